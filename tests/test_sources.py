"""Reading folders of Parquet uploads whose files differ in their columns."""

from __future__ import annotations

import pytest

from matchtags.jobs import ingest_exports_stream
from matchtags.sources.csv import file_headers, read_csv_exports, read_csv_group
from matchtags.sources.exports import MissingColumnsError, load_moments, read_current_exports, read_legacy_exports

COLUMNS = (
    "export_id bigint, tagged_at timestamp, analyst string, match_ref string, adversario string, competicao string, "
    "resultado string, half string, minute string, duration_sec string, polarity string, phase string, zone string, "
    "categories string, qualifiers string, players_involved_names string, priority string"
)
# A made-up clip row.
ROW = (1, None, "G1", "M1", "X", "Cup", "1-0", "1", "3", "5", "bom", "attack", "left", "press", "fast", "Ana", "alta")


def test_a_column_some_uploads_lack_is_read_where_present(spark, tmp_path):
    spark.createDataFrame([ROW], COLUMNS).write.parquet(str(tmp_path / "a"))
    spark.createDataFrame([ROW + ("with text",)], COLUMNS + ", description string").write.parquet(str(tmp_path / "b"))
    loaded = load_moments(read_current_exports(spark, str(tmp_path / "*")))
    assert sorted(r["description"] or "" for r in loaded.collect()) == ["", "with text"]


def test_an_upload_without_a_required_column_is_rejected(spark, tmp_path):
    spark.createDataFrame([ROW[:11]], ", ".join(COLUMNS.split(", ")[:11])).write.parquet(str(tmp_path / "a"))
    with pytest.raises(MissingColumnsError):
        read_legacy_exports(spark, str(tmp_path / "a"))


def test_one_upload_without_a_required_column_among_others(spark, tmp_path):
    names = COLUMNS.split(", ")
    for table, lacking in (("moments", "minute string"), ("legacy_moments", None)):
        kept = [i for i, name in enumerate(names) if name != lacking]
        spark.createDataFrame([ROW], COLUMNS).write.parquet(f"{tmp_path}/{table}.parquet")
        part = spark.createDataFrame([tuple(ROW[i] for i in kept)], ", ".join(names[i] for i in kept))
        part.write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(MissingColumnsError, match="minute"):
        read_current_exports(spark, f"{tmp_path}/moments.parquet")
    with pytest.raises(MissingColumnsError, match="minute"):
        ingest_exports_stream(spark, str(tmp_path), f"{tmp_path}/job")
    assert read_current_exports(spark, f"{tmp_path}/moments.parquet", check=False).count() == 2


def test_csv_files_are_grouped_by_their_first_line(spark, tmp_path):
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    cells = dict(zip(names, ["7", "", *ROW[2:]], strict=True))
    bom = chr(0xFEFF)
    (tmp_path / "a.csv").write_text(bom + ",".join(names) + "\r\n" + ",".join(map(str, cells.values())) + "\r\n")
    turned = names[::-1]
    line = ",".join(str(cells[n]) for n in turned)
    for name in ("b.csv", "c d.csv"):
        (tmp_path / name).write_text(",".join(turned) + f"\n{line}\n" + line.replace("press", '"a ""b"", c\nd"') + "\n")
    (tmp_path / "empty.csv").write_text("")
    headers = file_headers(spark, [str(tmp_path)])
    assert sorted(headers.values()) == sorted([",".join(names), ",".join(turned), ",".join(turned)])
    frames = read_csv_exports(spark, [str(tmp_path)])
    assert len(frames) == 2
    loaded = load_moments(*frames).collect()
    assert sorted(r.categories for r in loaded) == ['a "b", c\nd'] * 2 + ["press"] * 3
    assert {(r.export_id, r.analyst, r.minute) for r in loaded} == {(7, "G1", 3.0)}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_large_csv_file_with_line_breaks_in_cells_is_read_in_parts(spark, tmp_path, end):
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    # Made-up cells: line breaks, quotes and commas inside quotes, a quote inside plain text, a cell longer than a part.
    cells = ["press", f'"a ""b"", c{end}{end}d"', f'"{end},"""', '5" pass', '""', "", f'"{f"long, {end}" * 200}"']
    lines = [",".join(cells[(row * 5 + column * column) % (7 if row % 40 == 0 else 6)] for column in range(len(names))) for row in range(300)]
    path = tmp_path / "a, b.csv"
    path.write_text(end.join([",".join(names), *lines, ""]), newline="")
    whole = read_csv_group(spark, [str(path)], ",".join(names))
    parts = read_csv_group(spark, [str(path)], ",".join(names), part_bytes=1000)
    assert whole.rdd.getNumPartitions() == 1
    assert parts.rdd.getNumPartitions() >= path.stat().st_size // 1000
    assert parts.columns == whole.columns
    assert len(whole.collect()) == 300
    assert parts.collect() == whole.collect()
