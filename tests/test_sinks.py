"""Written lists."""

from __future__ import annotations

from tillwise.sources.sinks import write_csv


def test_sorted_list_is_written_in_ordered_parts(spark, tmp_path):
    write_csv(spark.range(0, 1000, 1, 4), str(tmp_path / "list"))
    parts = [p.read_text().splitlines() for p in sorted((tmp_path / "list").glob("part-*"))]
    assert len(parts) == 4 and all(p[0] == "id" for p in parts)
    assert [int(x) for p in parts for x in p[1:]] == list(range(1000))
