"""All file contents in these tests are synthetic, and many are intentionally malformed."""

import csv
import io
import math
import random
import struct
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from shelfcast.jobs.review import review_paths
from shelfcast.plans import files
from shelfcast.retail import MANIFEST_FIELDS
from shelfcast.sources.charts import (
    extract_figure_points,
    read_series_json,
    write_series_json,
)
from shelfcast.sources.csv_documents import infer_document_types, parse_documents
from shelfcast.sources.csv_files import (
    reload_csv,
    scan_csv,
    write_csv,
    read_file_records,
)
from shelfcast.sources.csv_lines import parse_lines, read_lines
from shelfcast.sources.csv_records import (
    CsvOptions,
    parse_with_declared_schema,
    split_documents_into_records,
    fixed_schema_options,
    parse_with_inferred_schema,
)
from shelfcast.sources.scratch import create_scratch_folder, get_checkpoint_dir
from tests.support import (
    assert_rows_equal,
    collect_column,
    day,
    run_sql,
    settings,
    table,
)

SPECIAL_CHARACTERS = [
    '"',
    '"',
    ",",
    "\\",
    " ",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "#",
    "'",
    "a",
    "é",
    "😀",
    "\x00",
    "\x1f",
]
TEXT_FIELDS = {"id": "bigint", "a": "string", "b": "string"}


def generate_special_character_rows(num_rows):
    rng = random.Random(0)
    return [
        (
            i,
            *(
                "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randint(1, 6)))
                for _ in "ab"
            ),
        )
        for i in range(num_rows)
    ]


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def write_files(folder, contents):
    for name, text in contents.items():
        Path(folder, name).parent.mkdir(exist_ok=True)
        Path(folder, name).write_bytes(text.encode())


def counts_by_file(scan_result):
    return {
        Path(name).name: tuple(counts)
        for name, *counts in scan_result.report().collect()
    }


def test_csv_scan_infers_types_from_every_record(spark, folder):
    header = "id,gap,late.text,who\r\n"
    write_files(folder, {"a.csv": header + '1,5,7,"Doe, ""Sam"""\r\n' * 3000})
    write_files(folder, {"b.csv": header + " 2 ,NA,x,\\\r\n3,4\r\n"})
    accepted_df = scan_csv(spark, folder).accepted()
    assert accepted_df.dtypes == [
        ("id", "bigint"),
        ("gap", "double"),
        ("late.text", "string"),
        ("who", "string"),
    ]
    assert_rows_equal(
        accepted_df.distinct(),
        [(1, 5.0, "7", 'Doe, "Sam"'), (2, None, "x", "\\"), (3, 4.0, None, None)],
    )


def test_csv_scan_parses_booleans_infinities_and_null_tokens(spark, folder):
    write_files(
        folder,
        {
            "a.csv": "flag,x,n,word\nTrue,-INF,None,true\n   \nfalse, 1e999 ,n/a,yes\n#N/A,2,3,?\n"
        },
    )
    expected = [
        (True, -math.inf, None, "true"),
        (False, math.inf, None, "yes"),
        (None, 2.0, 3.0, "?"),
    ]
    assert_rows_equal(scan_csv(spark, folder).accepted(), expected)
    custom_nulls_df = scan_csv(spark, folder, CsvOptions(missing=["?"])).accepted()
    assert_rows_equal(
        custom_nulls_df.select("n", "word"),
        [("None", "true"), ("n/a", "yes"), ("3", None)],
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_scan_resolves_columns_from_each_file_header(spark, folder, multi_line):
    write_files(
        folder,
        {
            "a.csv": "x,y\r\n1,100\n2,200\r\n",
            "b.csv": "y,x\n300,3",
            "sub/c.csv": "x,y,X\n4,400,z\n",
        },
    )
    scan_result = scan_csv(spark, folder, multi_line=multi_line)
    assert scan_result.headings == {"x": "x", "y": "y", "X_": "X"}
    assert_rows_equal(
        scan_result.accepted(),
        [(1, 100, None), (2, 200, None), (3, 300, None), (4, 400, "z")],
    )


def test_every_record_is_accepted_or_reported(spark, folder):
    contents = {
        "a.csv": "x,y\n1,2\n3\n4,5,6\n",
        "b.csv": 'x,lost\n1,2\n3,"open\n',
        "c.csv": "x,x\n1,2",
        "d.csv": "x,z",
    }
    write_files(folder, contents)
    scan_result = scan_csv(spark, folder)
    assert_rows_equal(scan_result.accepted(), [(1, 2.0, None), (3, None, None)])
    expected = [
        ("too long", "4,5,6"),
        ("file quoting", "1,2"),
        ("file quoting", '3,"open'),
        ("headings", "1,2"),
    ]
    assert_rows_equal(
        scan_result.rejected().filter("NOT is_header").select("reason", "text"),
        expected,
    )
    assert counts_by_file(scan_result) == dict(
        zip(contents, [(3, 2, 1, 1), (2, 0, 0, 2), (1, 0, 0, 1), (0, 0, 0, 0)])
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_fixed_schema_rejects_records_with_wrong_field_count(spark, folder, multi_line):
    write_files(
        folder, {"a.csv": "x,y\n1,2021-01-05\n2\n3,2021-01-05,extra\n\n4,soon\n"}
    )
    types = {"n": "bigint", "day": "date"}
    records = read_file_records(spark, folder, multi_line)
    scan_result = parse_with_declared_schema(
        records, dict(zip(types, types)), types, fixed_schema_options(list(types))
    )
    assert_rows_equal(scan_result.accepted(), [(1, date(2021, 1, 5))])
    assert collect_column(scan_result.rejected(), "reason", "position") == [
        "too short",
        "too long",
        "unreadable day",
    ]


def test_file_split_across_partitions_preserves_header_and_order(spark, folder):
    write_files(folder, {"a.csv": "\nx\n" + "\n".join(map(str, range(3000)))})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        scan_result = scan_csv(spark, folder, multi_line=False)
    assert collect_column(scan_result.accepted("position"), "x", "position") == list(
        range(3000)
    )


def test_positions_follow_file_and_record_order(spark, folder):
    write_files(folder, {"1.csv": "x\nc\na\n", "2.csv": "x\nz\nb\nlonger file\n"})
    accepted_df = scan_csv(spark, folder).accepted("file", "position")
    assert collect_column(accepted_df, "x", ["file", "position"]) == [
        "c",
        "a",
        "z",
        "b",
        "longer file",
    ]


def test_empty_files_produce_empty_dataframe(spark, folder):
    write_files(folder, {"a.csv": "", "b.csv": "\n"})
    documents_df = table(spark, "id int, content string", [(1, None), (2, "")])
    for scan_result in (
        scan_csv(spark, folder),
        parse_with_inferred_schema(
            split_documents_into_records(documents_df, "id", "content")
        ),
    ):
        assert (
            scan_result.accepted().columns,
            scan_result.accepted().count(),
            scan_result.rejected().count(),
        ) == ([], 0, 0)


def test_csv_round_trip_preserves_special_characters_and_double_precision(
    spark, folder
):
    rng = random.Random(1)
    doubles = [
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        2e23,
        *struct.unpack("995d", rng.randbytes(995 * 8)),
    ]
    rows = [
        (*row, 1.0 if math.isnan(x) else x, "NA")
        for row, x in zip(generate_special_character_rows(1000), doubles, strict=True)
    ]
    original_df = table(
        spark, "id bigint, a string, b string, x double, word string", rows
    )
    original_df = original_df.select("a", "id", "x", "word", "b")
    write_csv(original_df, f"{folder}/out")
    reloaded_df = reload_csv(spark, f"{folder}/out", original_df.schema)
    assert list(map(repr, reloaded_df.orderBy("id").collect())) == list(
        map(repr, original_df.orderBy("id").collect())
    )


def test_csv_round_trip_preserves_microseconds(spark, folder):
    timestamp = datetime(2021, 3, 14, 2, 30, 5, 123456)
    original_df = table(
        spark, "zoned timestamp, zoneless timestamp_ntz", [(timestamp, timestamp)]
    )
    write_csv(original_df, f"{folder}/out")
    assert_rows_equal(
        reload_csv(spark, f"{folder}/out", original_df.schema), original_df
    )


def test_missing_values_are_written_as_empty_fields(spark, folder):
    write_csv(
        table(
            spark,
            "id int, x double, a string, b string",
            [(1, math.nan, "", 'say "hi"')],
        ),
        f"{folder}/out",
    )
    assert [path.read_text() for path in Path(folder).glob("out/*.csv")] == [
        'id,x,a,b\n1,,,"say ""hi"""\n'
    ]


def test_line_and_document_parsers_read_stdlib_csv_output(spark):
    rows = generate_special_character_rows(1000)
    lines_df = table(
        spark,
        "line_text string",
        [(to_csv_text([row]).removesuffix("\r\n"),) for row in rows],
    )
    assert_rows_equal(
        parse_lines(lines_df, TEXT_FIELDS, "id,")
        .filter("reason IS NULL")
        .select(*TEXT_FIELDS),
        rows,
    )
    documents_df = table(
        spark, "content string", [(to_csv_text([TEXT_FIELDS, *rows]),)]
    )
    assert_rows_equal(parse_documents(documents_df, "content", TEXT_FIELDS, []), rows)
    assert_rows_equal(
        parse_with_inferred_schema(
            split_documents_into_records(
                documents_df.selectExpr("1 id", "*"), "id", "content"
            )
        ).accepted(),
        rows,
    )
    assert set(
        collect_column(
            infer_document_types(documents_df, "content", []), "n_records", "column_no"
        )
    ) == {1000}


def test_malformed_quoting_does_not_affect_other_documents(spark):
    contents = [
        'id,a,b\n1,"open,x\n2,a"b,"c"d\n"',
        "\N{BYTE ORDER MARK}\n\nid,a,b\r\n3,x,y\n4,x,y\r\n",
    ]
    documents_df = table(spark, "file int, content string", enumerate(contents))
    parsed_rows = parse_documents(
        documents_df, "content", TEXT_FIELDS, ["file"]
    ).collect()
    assert_rows_equal(
        [row for row in parsed_rows if row.file == 1],
        [(1, 3, "x", "y"), (1, 4, "x", "y")],
    )


def test_unclosed_quote_does_not_affect_other_lines(spark, folder):
    write_files(folder, {"feed.csv": 'id,a,b\r\n1,"open,x\r\n2,y,z\r\nthree,y,z\n'})
    parsed_df = parse_lines(read_lines(spark.read, folder), TEXT_FIELDS, "id,")
    expected = [
        ('1,"open,x', "shape", ""),
        ("2,y,z", None, ""),
        ("three,y,z", "number", "id"),
    ]
    assert_rows_equal(parsed_df.select("line_text", "reason", "bad_fields"), expected)


def test_manifest_csv_scan_accounts_for_every_record(spark, medium_tables):
    expected = []
    for file_id, content in run_sql(
        "SELECT file_id, coalesce(content, '') FROM manifest_files", medium_tables
    )[1]:
        records = list(filter(None, csv.reader(io.StringIO(content, newline=""))))[1:]
        expected += [
            (file_id, position, "too long" if len(record) > 10 else None)
            for position, record in enumerate(records, 1)
        ]
    scanned_df = files.manifest_csv_scan(spark, medium_tables)
    assert scanned_df.columns[4:] == list(MANIFEST_FIELDS)
    assert_rows_equal(scanned_df.select("file", "position", "reason"), expected)


def test_every_data_line_is_either_ingested_or_quarantined(spark, odd_tables):
    line_count_sql = "SELECT count(*) FROM inventory_lines WHERE line_text <> '' AND line_text NOT LIKE 'Date,%'"
    output_dfs = files.inventory_csv_ingest(
        spark, odd_tables
    ), files.inventory_csv_quarantine(spark, odd_tables)
    assert [(sum(df.count() for df in output_dfs),)] == run_sql(
        line_count_sql, odd_tables
    )[1]


def test_chart_series_round_trip_returns_points_in_date_order(spark, folder):
    points = [
        ("a", day(1), 0.1 + 0.2),
        ("a", day(0), None),
        ("only nulls", day(0), None),
    ]
    write_series_json(
        table(spark, "series_name string, t date, value double", points),
        f"{folder}/chart",
        "t",
    )
    expected = [
        ("a", [day(0), day(1)], [None, 0.1 + 0.2]),
        ("only nulls", [day(0)], [None]),
    ]
    assert (
        sorted(map(tuple, read_series_json(spark, f"{folder}/chart").collect()))
        == expected
    )


def test_missing_or_malformed_chart_series_raise_errors(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_series_json(spark, f"{folder}/absent")
    write_files(folder, {"cut.json": '{"series_name": "a", "x": ['})
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_series_json(spark, folder).collect()


def test_figures_with_invalid_schema_are_marked_unreadable(spark):
    traces = [
        "5",
        "null",
        "[]",
        '{"y": 3}',
        '{"y": [1, "two"]}',
        '{"y": [NaN]}',
        '{"y": [1]}, {"x": {"a": 1}}',
    ]
    traces += [
        '{"name": {"a": 1}, "y": [1]}',
        '{"name": 5, "y": [1]}',
        '{"x": [{"a": 1}]}',
        '{"x": [["2021-01-05"]]}',
    ]
    figures_df = table(
        spark,
        "id int, content string",
        enumerate(f'{{"data": [{trace}]}}' for trace in traces),
    )
    assert collect_column(
        extract_figure_points(figures_df, "content", ["id"]), "status", "id"
    ) == ["unreadable"] * len(traces)


def test_figures_are_loaded_from_their_paths(spark, folder):
    actuals = (
        '{"name": "Actual Sales", "x": ["2021-01-01", "2021-01-02"], "y": [10, 20]}'
    )
    forecast = '{"name": "Forest", "x": ["2021-01-03", "2021-01-02", "2021-01-01"], "y": [5, 21, 17]}'
    write_files(
        folder,
        {
            "a [1] 50%?.json": f'{{"data": [\n{actuals},\n{forecast}]}}',
            "empty.json": "",
        },
    )
    Path(folder, "binary.json").write_bytes(b'{"data": [], "x": "\xff"}')
    names = ["a [1] 50%?.json", "empty.json", "binary.json", "absent/chart.json"]
    review_rows = (
        review_paths(spark, *[f"{folder}/{name}" for name in names])
        .orderBy("path", "series_no")
        .collect()
    )
    assert [row.status for row in review_rows] == [
        "ok",
        "ok",
        "not_found",
        "unreadable",
        "unreadable",
    ]
    assert review_rows[1][3:] == ("Forest", 3, day(0), day(2), 2, 5.0, 37.5)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "work")
    second_path = create_scratch_folder(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark).rstrip("/"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
