"""Lines shared by many sites against counting them in Python."""

import random
from collections import defaultdict

from riskframe.llm.line_dedup import remove_widespread_lines


def test_equals_counting(spark):
    draw = random.Random(6)
    pool = [f"line {i}" for i in range(40)] + ["", "  "]
    rows = [(i, draw.choice(["s1", "s2", "s3", "s4", "s5", "s6", None]),
             "\n".join(draw.choices(pool[:draw.randrange(3, 42)], k=draw.randrange(1, 9)))) for i in range(60)]
    rows += [(100, "s1", None), (101, "s2", ""), (102, "s3", "alone "), rows[0]]
    sites = defaultdict(set)
    for _, site, text in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site)
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'c' as line")
    found = remove_widespread_lines(frame)
    assert found.columns == [*frame.columns, "lines_removed"] and found.count() == len(rows)
    expected = {i: None if t is None else "\n".join(x for x in t.split("\n") if not x.strip() or len(sites[x.strip()]) < 5)
                for i, _, t in rows}
    assert {r.doc_id: r.text for r in found.collect()} == expected
