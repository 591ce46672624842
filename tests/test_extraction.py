"""Tests for reading raw level files from disk and caching them as Parquet, using synthetic data."""

import pytest

from hearthledger.functions.csv_lines import CsvFormat, Field
from hearthledger.plans import ingest
from hearthledger.sources.delivery import IDS_PER_FILE, assign_levels
from hearthledger.sources.extraction import Extraction, LevelError, read_level_file
from hearthledger.sources.layouts import get_builtin_layouts, read_layouts
from hearthledger.sources.level_cache import cache_levels
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import create_local_df
from tests.builders import SurveyBuilder, key
from tests.comparing import get_query_plan, rows_of

LAYOUT = [Field("name", "string", True), Field("multiplier", "bigint")]
LAYOUTS = dict.fromkeys(range(1, 16), LAYOUT)


def build_extraction(spark, folder, files, csv_format=CsvFormat()) -> Extraction:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode(csv_format.encoding))
    return Extraction.of_folder(spark, str(folder), LAYOUTS, csv_format)


def test_assigns_levels_from_file_names(spark):
    expected = {
        "LEVEL - 01 (a).csv": (1, "chosen"),
        "level_1.CSV": (1, "repeat"),
        "wave2_level_008.txt": (8, "chosen"),
        "levels level_120.csv": (12, "chosen"),
        "level00.csv": (0, "out_of_range"),
        "lvl_3.csv": (None, "unmatched"),
        "level_3.csv.bak": (None, "ignored"),
    }
    files_df = create_local_df(
        spark, enumerate(expected), "file_id bigint, file_name string"
    )
    assert {
        r.file_name: (r.level, r.status) for r in assign_levels(files_df).collect()
    } == expected


def test_failed_level_is_reported_without_blocking_others(spark, tmp_path, caplog):
    files = {
        "LEVEL 1 [final] {50%}*.csv": '\ufeff"a, b",c\r\nx,100\r\n\r\ny,NA\r\n,5\r\n',
        "level_1.csv": "a,b\nother,1\n",
        "level_2.csv": "a,b,c\nx,1,2\n",
        "level_3.csv": "",
        "level_4.csv": "a,b\n",
        "_level_15.csv": "a,b\nhidden,1\n",
        "level_16.csv": "a,b\n",
        "notes.txt": "hello",
    }
    extraction = build_extraction(spark, tmp_path, files)
    report = rows_of(
        extraction.report(), "level", "status", "row_count", "rejected_lines"
    )
    assert report[:4] == [
        (1, "loaded", 2, 1),
        (2, "failed", None, None),
        (3, "failed", None, None),
        (4, "loaded", 0, 0),
    ]
    assert report[4:14] == [(level, "missing", None, None) for level in range(5, 15)]
    assert (
        report[14] == (15, "failed", None, None)
        and "'_level_15.csv' cannot be" in caplog.text
    )
    rows_by_level = {level: rows_of(df) for level, df in extraction.levels().items()}
    assert rows_by_level == {1: [("x", 100), ("y", None)], 4: []}
    for warning in (
        "already has a file",
        "out of range",
        "gives no level",
        "levels [5, 6",
    ):
        assert warning in caplog.text
    with pytest.raises(LevelError, match="has 3 columns, but the layout has 2"):
        extraction.level(2)
    with pytest.raises(LevelError, match="unknown"):
        extraction.level(16)


def test_multi_partition_read_skips_only_the_header(spark, tmp_path, configure):
    text = "header,0\n" + "".join(f"row,{row_no}\n" for row_no in range(1, 2001))
    configure("spark.sql.files.maxPartitionBytes", "1000")
    extraction = build_extraction(
        spark, tmp_path, {"level_1.csv": text, "level_2.csv": text}
    )
    level_stats = rows_of(
        extraction.shapes(), "row_count", "min_multiplier", "max_multiplier"
    )
    assert level_stats == [(2000, 1, 2000)] * 2
    numbers_df = extraction.preview(2).dropna(subset="number_value")
    assert rows_of(numbers_df, "row_no", "number_value") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]


def test_reads_custom_csv_format(spark, tmp_path):
    csv_format = CsvFormat("|", "'", null_tokens=("?",), encoding="ISO-8859-1")
    text = "a|b\n'l''été|x'|?\nNA|2\n"
    level_df = build_extraction(
        spark, tmp_path, {"level_7.txt": text}, csv_format
    ).level(7)
    assert rows_of(level_df) == [("NA", 2), ("l'été|x", None)]


def test_missing_folder_and_unknown_level_raise(spark, tmp_path, tiny_dir):
    with pytest.raises(FileNotFoundError):
        Extraction.of_folder(spark, str(tmp_path / "nowhere"), LAYOUTS)
    with pytest.raises(LevelError):
        ingest.level_scan(spark, tiny_dir, level=0)


def test_cache_reparses_only_changed_levels(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    cache_dir = tmp_path / "cache"
    files = {"level_4.csv": "a,b\nx,1\n", "level_6.csv": "a,b\ny,2\n"}
    cache_levels(build_extraction(spark, raw_dir, files), str(cache_dir))
    cached = cache_levels(
        build_extraction(spark, raw_dir, {"level_6.csv": "a,b\nnew,3\n"}),
        str(cache_dir),
    )
    assert {level: rows_of(df) for level, df in cached.items()} == {
        4: [("x", 1)],
        6: [("new", 3)],
    }
    assert [
        ReleaseStore(spark, cache_dir / f"level0{level}").current().number
        for level in cached
    ] == [1, 2]


def test_layout_table_matches_builtin_layouts_and_is_validated(
    spark, tmp_path, tiny_dir
):
    layouts = read_layouts(spark, f"{tiny_dir}/level_layouts.parquet")
    assert get_builtin_layouts() == layouts
    layouts_path = tmp_path / "layouts.csv"
    layouts_path.write_text(
        "level,no,name,type,required\n1,1,name,string,true\n1,3,size,int,false\n"
    )
    with pytest.raises(ValueError, match="column 2 exactly once"):
        read_layouts(spark, str(layouts_path))


def build_corrupt_extraction(spark, folder, encoding) -> Extraction:
    """Build an extraction over two files, the second with an invalid byte in its last line."""
    folder.mkdir(exist_ok=True)
    (folder / "level_1.csv").write_bytes(b"a,b\nx,1\n")
    (folder / "level_2.csv").write_bytes(b"a,b\ny,2\nz\xe9,3\n")
    return Extraction.of_folder(
        spark, str(folder), LAYOUTS, CsvFormat(encoding=encoding)
    )


def test_mid_file_decoding_error_fails_only_that_level(spark, tmp_path, caplog):
    report_df = build_corrupt_extraction(spark, tmp_path / "raw", "US-ASCII").report()
    assert rows_of(report_df, "level", "status", "row_count")[:2] == [
        (1, "loaded", 1),
        (2, "failed", None),
    ]
    assert "'level_2.csv' cannot be read: [MALFORMED_CHARACTER_CODING]" in caplog.text
    extraction = build_corrupt_extraction(spark, tmp_path / "raw", "US-ASCII")
    cached = cache_levels(extraction, str(tmp_path / "cache"))
    assert {level: rows_of(df) for level, df in cached.items()} == {1: [("x", 1)]}


def test_rejects_invalid_utf8_line(spark, tmp_path):
    extraction = build_corrupt_extraction(spark, tmp_path, "UTF-8")
    assert rows_of(extraction.level(2)) == [("y", 2)]
    rejected_row = (2 * IDS_PER_FILE + 3, 2, "encoding", None, "z\ufffd,3")
    assert rows_of(extraction.rejected_lines()) == [rejected_row]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_rejected_line_ids_encode_file_and_line_number(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = ["a" * 400 + ",b", *("" if n % 7 == 0 else "row,1" for n in range(2, 401))]
    for line_no in (2, 290, 400):
        lines[line_no - 1] = f"broken {line_no}"
    files = dict.fromkeys(["level_1.csv", "level_14.csv"], "\n".join(lines))
    rejected_df = build_extraction(spark, tmp_path, files).rejected_lines()
    assert rows_of(rejected_df, "line_id", "line_text") == [
        (file_id * IDS_PER_FILE + n, f"broken {n}")
        for file_id in (1, 2)
        for n in (2, 290, 400)
    ]


def test_preview_reads_only_until_it_has_enough_valid_rows(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "level_1.csv").write_bytes(b"a,b\n" + b"broken\n" * 2000 + b"last,1\n")
    # The last line is deliberately corrupt, so reading this file to the end would fail.
    (tmp_path / "level_2.csv").write_bytes(b"a,b\n" + b"early,2\n" * 2000 + b"\xe9,3\n")
    extraction = build_extraction(spark, tmp_path, {}, CsvFormat(encoding="US-ASCII"))
    names_df = extraction.preview(2).dropna(subset="text_value")
    assert rows_of(names_df, "level", "text_value") == [
        (1, "last"),
        (2, "early"),
        (2, "early"),
    ]


def test_archive_preview_orders_by_line_id_and_pushes_down_range_filter(
    spark, tmp_path
):
    builder = SurveyBuilder()
    for household_no in range(9):
        builder.listed(key(household_no))
    builder.deliver("level_1.csv", builder.raw_lines(1))
    builder.rows["survey_lines"].reverse()
    preview_df = ingest.level_preview(spark, builder.write(tmp_path), rows=2)
    numbers_df = preview_df.filter("column_name = 'sample_hhld_no'")
    assert rows_of(numbers_df, "row_no", "number_value") == [(1, 0), (2, 1)]
    assert "LessThanOrEqual(line_id" in get_query_plan(preview_df)


def test_named_file_overrides_discovery_for_its_level_only(spark, tmp_path):
    files = {
        "level_1.csv": "a,b\nx,1\n",
        "level_3.csv": "a,b\ny,2\n",
        "lvl2.csv": "a,b\nz,3\n",
    }
    build_extraction(spark, tmp_path, files | {"wide.csv": "a,b,c\n"})
    overrides = {2: "lvl2.csv", 3: "absent.csv", 4: "level_1.csv"}
    extraction = Extraction.of_folder(
        spark, str(tmp_path), LAYOUTS, named_files=overrides
    )
    assert rows_of(extraction.report(), "level", "file_name", "row_count")[:4] == [
        *[
            (1, "level_1.csv", 1),
            (2, "lvl2.csv", 1),
            (3, None, None),
            (4, "level_1.csv", 1),
        ]
    ]
    assert rows_of(read_level_file(spark, f"{tmp_path}/lvl2.csv", 9, LAYOUTS)) == [
        ("z", 3)
    ]
    with pytest.raises(LevelError, match="has 3 columns, but the layout has 22"):
        read_level_file(spark, f"{tmp_path}/wide.csv", 14)
    with pytest.raises(LevelError, match="Level 16 is unknown"):
        read_level_file(spark, f"{tmp_path}/lvl2.csv", 16)
