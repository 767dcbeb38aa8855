"""CSV round trip and validated ingest on small rows built here."""

from __future__ import annotations

import os
import tempfile
from riskframe.sources.csv import MISSING_MARKERS, read_csv, read_plain_csv, write_csv
from riskframe.sources.tables import APPLICATIONS_SCHEMA, conform


def test_csv_round_trip_keeps_everything(spark, sf001):
    apps = spark.read.parquet(os.path.join(sf001, "applications.parquet"))
    # Made-up awkward text for the test: quotes, commas, tabs, line breaks, backslashes,
    # white space, non-ASCII, an empty string, the null token itself, and a null.
    odd = ['a,"b"\tc\nd', "\\N", "\\", " lead", "", None, "né – ü", '"']
    rows = apps.limit(len(odd)).collect()
    extra = spark.createDataFrame(
        [r.asDict() | {"SK_ID_CURR": 10_000_000 + i, "ORGANIZATION_TYPE": t,
                       "AMT_CREDIT": 0.1 + i / 3}
         for i, (r, t) in enumerate(zip(rows, odd))], APPLICATIONS_SCHEMA)
    data = conform(apps, APPLICATIONS_SCHEMA).unionByName(extra)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "apps")
    write_csv(data, path)
    back = read_csv(spark, path, APPLICATIONS_SCHEMA)
    assert back.columns == data.columns
    assert back.exceptAll(data).count() == 0 and data.exceptAll(back).count() == 0


def test_plain_csv_keeps_text_as_it_stands(spark, tmp_path):
    # Made up for the test: what other tools may put into text fields.
    lines = ["id,name,amount", "1,\\N and \\more,1.5", '2,"Société ""Été"", Paris",', "3,,2", '4,"", 3.0',
             "5,  spaced ,4"]
    path = tmp_path / "export.csv"
    path.write_bytes("\n".join(lines).encode("latin-1"))
    got = read_plain_csv(spark, str(path), "id int, name string, amount double", "ISO-8859-1").orderBy("id").collect()
    assert [r["name"] for r in got] == ["\\N and \\more", 'Société "Été", Paris', None, None, "  spaced "]
    assert [r["amount"] for r in got] == [1.5, None, 2.0, 3.0, 4.0]
    path.write_text('id,name\n1,"two\nlines"\n2,b\n')
    got = read_plain_csv(spark, str(path), "id int, name string", multi_line=True).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "two\nlines"), (2, "b")]


def test_missing_markers_and_plain_text(spark, tmp_path):
    # Made-up delivery: markers in text and number fields, a backslash, an accented letter, a quote and a line break.
    text = 'id,name,amount\n1,\\é Clerk,NA\n2,"None",1.5\n3,"say ""hi"",\nNA",n/a\n4, NA ,nan\n5,XNA,-2\n,#N/A,\n'
    schema = "id long, name string, amount double"
    expected = [(1, "\\é Clerk", None), (2, None, 1.5), (3, 'say "hi",\nNA', None), (4, " NA ", None), (5, "XNA", -2.0), (None, None, None)]
    for encoding in ("ISO-8859-1", "UTF-8"):
        (tmp_path / f"{encoding}.csv").write_bytes(text.encode(encoding))
        found = read_plain_csv(spark, str(tmp_path / f"{encoding}.csv"), schema, encoding, multi_line=True, missing=MISSING_MARKERS)
        assert [tuple(r) for r in found.collect()] == expected
