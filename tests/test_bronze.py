import gzip
import json
import re
from pathlib import Path

import pytest
from pyarrow import fs

from lauter.plans.bronze.archive import archive_pages
from lauter.plans.bronze.salvage import bronze_salvage, salvage
from lauter.plans.bronze.upkeep import find_page_gaps, purge_stale_pages
from lauter.plans.bronze.validation import quarantine_files
from lauter.schema import RAW_COLUMNS
from lauter.session import settings
from lauter.sources import bronze
from lauter.sources.bronze import (
    read_files,
    read_json,
    read_chunks,
    parse_records,
    parse_chunk_records,
    write_files,
)
from lauter.sources.inputs import read_input
from tests.support import (
    assert_matches_reference,
    at,
    collect_multiset,
    make_bronze_file_row,
    create_dataframe,
    read_input_rows,
)

# Synthetic pages, some deliberately corrupted, with the expected (id, phone, longitude) rows.
PAGE_CASES = [
    (
        '[{"id": "a", "longitude": "1.5"}, {"longitude": 2}]',
        [("a", None, None), (None, None, 2.0)],
    ),
    ('[{"id": "a", "extra": {"id": "b"}, "Phone": "1"}]', [("a", None, None)]),
    ('[{"id": 7, "phone": 555.0100, "longitude": "NaN"}]', [("7", "555.0100", None)]),
    ('[{"id": "\\"phone\\": 1.50", "phone":1e3}]', [('"phone": 1.50', "1e3", None)]),
    ('[{"id": "\\u00e9"}, {}]', [("é", None, None), (None, None, None)]),
    ('[{"phone" : 1.50, "longitude" : 1.50}]', [(None, "1.50", 1.5)]),
    ('[{"id": "a"}, {"id"', [(None, None, None)]),
    ("[", [(None, None, None)]),
    ("[]", []),
    ("", []),
    (" ", []),
]


def create_bronze_files_df(spark, *contents):
    rows = [
        make_bronze_file_row(page, content)
        for page, content in enumerate(contents, start=1)
    ]
    return create_dataframe(spark, "bronze_files", rows)


@pytest.mark.parametrize(("content", "expected"), PAGE_CASES)
def test_read_json_and_parse_records_return_same_records(
    spark, folder, content, expected
):
    files_df = create_bronze_files_df(spark, content)
    write_files(files_df, folder("bronze"))
    stored_df = read_files(spark, folder("bronze"))
    for records_df in (read_json(spark, folder("bronze")), parse_records(stored_df)):
        assert (
            list(map(tuple, records_df.select("id", "phone", "longitude").collect()))
            == expected
        )


def write_file(path, content):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    data = content.encode()
    Path(path).write_bytes(gzip.compress(data) if path.endswith(".gz") else data)


@pytest.mark.parametrize(
    ("sources", "expected"),
    [
        (["b"], "12345"),
        (["b/*.json"], "1"),
        (["b/day=[12]/*/*.{json,gz}", "b/day=1", "b/1.json"], "1235"),
        (["b/day=*/x"], "4"),
        (["b/nothing*"], ""),
    ],
)
def test_recursively_reads_each_matching_file_once(spark, folder, sources, expected):
    names = [
        "1.json",
        "day=1/feed_id=1/2.json",
        "day=2/feed_id=1/3.json.gz",
        "day=3/x/y/z/4.json",
    ]
    for name in [*names, "day=1/5.txt", "day=1/_hidden/6.json"]:
        write_file(folder(f"b/{name}"), json.dumps([{"id": Path(name).name[0]}]))
    records_df = parse_chunk_records(
        read_chunks(spark, [folder(source) for source in sources])
    )
    assert sorted(row.id for row in records_df.collect()) == list(expected)


def test_chunk_reader_matches_spark_on_jsonl_and_gzip(spark, folder, monkeypatch):
    monkeypatch.setattr(bronze, "PIECE_BYTES", 16)
    # Synthetic JSON Lines input with one deliberately truncated line.
    lines = (
        '{"id": "é\u2028", "phone": 1.50}\r\n\n{"id": "b"}\n"id"\n{"id": "c", "x": [{}]}\n'
        * 3
    )
    for name, content in {
        "a.jsonl": lines,
        "b.gz": lines,
        "c.json.gz": "[{}, {}]",
    }.items():
        write_file(folder(f"bronze/{name}"), content)
    chunks_df = read_chunks(spark, folder("bronze"))
    assert chunks_df.count() > 6
    assert collect_multiset(
        parse_chunk_records(chunks_df).drop("path")
    ) == collect_multiset(read_json(spark, folder("bronze")))


def test_large_jsonl_file_is_split_across_tasks(spark, folder):
    records = [{"id": str(i), "name": "é" * 100} for i in range(3000)]
    path = folder("bronze/day=1/all [1]+{a,b}%20.jsonl")
    write_file(path, "\n".join(map(json.dumps, records)))
    write_file(folder("bronze/page.json"), json.dumps(records, indent=1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2**18}):
        chunks_df = read_chunks(spark, [folder("bronze"), folder("bronze/day=1")])
        parsed_df = parse_chunk_records(chunks_df).selectExpr(
            "path", "id", "spark_partition_id() AS task"
        )
        rows = parsed_df.collect()
    jsonl_rows = [row for row in rows if row.path == f"file:{path}"]
    assert sorted(int(row.id) for row in jsonl_rows) == list(range(3000))
    assert (len(rows), chunks_df.filter("piece = 0").count()) == (6000, 2)
    assert len({row.task for row in jsonl_rows}) > 4


def test_archive_stores_records_verbatim_in_date_partition(spark, folder):
    records = ['{"phone" : 1.50, "x": {"y": ["}"]}}', '{"id":"\\u00e9"}']
    rows = [
        make_bronze_file_row(page, f"[{record}]") for page, record in enumerate(records)
    ]
    rows += [
        make_bronze_file_row(2, "[{"),
        make_bronze_file_row(3, "[{}]", modified_at=at(2)),
    ]
    archive_pages(
        create_dataframe(spark, "bronze_files", rows),
        folder("bronze"),
        before=at(2).date(),
    )
    (archive_file,) = Path(folder("bronze/archive")).glob(
        "year=2025/month=5/day=1/*.gz"
    )
    assert set(gzip.decompress(archive_file.read_bytes()).decode().splitlines()) == set(
        records
    )
    assert set(
        collect_multiset(read_files(spark, folder("bronze/pages")), "content")
    ) == {("[{",), ("[{}]",)}


def test_failfast_read_raises_on_malformed_file(spark, folder):
    write_files(create_bronze_files_df(spark, "[{}", "[{}]"), folder("bronze"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json(spark, folder("bronze"), mode="FAILFAST").collect()


def test_write_overwrites_only_files_with_same_name(spark, folder):
    assert (
        write_files(create_bronze_files_df(spark, "[1]", "[2]"), folder("bronze")) == 2
    )
    write_files(create_bronze_files_df(spark, "[3]"), folder("bronze"))
    content_by_name = {
        file.name: file.read_text()
        for file in Path(folder("bronze/feed_id=1")).iterdir()
    }
    assert content_by_name == {
        "raw_page=1_items=2.json": "[3]",
        "raw_page=2_items=2.json": "[2]",
    }


def test_pages_round_trip_through_remote_storage(spark, folder, monkeypatch):
    def open_fake_remote_storage(uri):
        return fs.SubTreeFileSystem("/", fs.LocalFileSystem()), uri.removeprefix(
            "file:/"
        )

    # Unlike a real object store, the fake needs the directory to exist.
    Path(folder("bronze/feed_id=1")).mkdir(parents=True)
    monkeypatch.setattr(bronze, "_open_storage", open_fake_remote_storage)
    files_df = create_bronze_files_df(
        spark, *(f'["é{number}"]' for number in range(100))
    )
    write_files(files_df, folder("bronze"))
    stored_df = read_files(spark, folder("bronze"))
    assert collect_multiset(stored_df.drop("modified_at")) == collect_multiset(
        files_df.drop("modified_at")
    )


def test_file_names_cannot_cause_path_traversal(spark, folder):
    names = [
        "../../escaped.json",
        "..",
        ".hidden",
        "_skipped.json",
        "page.json.gz",
        "a+b c.json",
    ]
    files_df = create_dataframe(
        spark, "bronze_files", [(1, name, at(1), "[{}]") for name in names]
    )
    write_files(files_df, folder("bronze"))
    written_files = [file for file in Path(folder("")).rglob("*") if file.is_file()]
    assert {file.parent.name for file in written_files} == {"feed_id=1"}
    assert collect_multiset(
        read_files(spark, folder("bronze")), "file_name"
    ) == collect_multiset(files_df, "file_name")
    assert read_json(spark, folder("bronze")).count() == len(names)


def test_quarantine_separates_invalid_files_and_preserves_content(spark, folder):
    expected = {
        '[{"id": "a", "latitude": 1, "tags": [1]}]': ("ok", 1, 0),
        " ": ("blank", None, None),
        '[{"id": "a"}': ("malformed", None, None),
        '{"id": "a"}': ("malformed", None, None),
        '[{"id": "a"}, 1]': ("malformed", None, None),
        "[null]": ("malformed", None, None),
        "[]": ("no_records", 0, 0),
        '[{"phone": 5}, {"id": null}, {"id": "a"}]': ("mistyped", 3, 2),
        '[{"ID": "a"}, {"id": ""}]': ("missing_id", 2, 1),
    }
    files_df = create_bronze_files_df(spark, *expected)
    verdicts_df = quarantine_files(files_df, folder("accepted"), folder("quarantine"))

    actual = collect_multiset(
        verdicts_df.join(files_df, "file_name"),
        "content",
        "verdict",
        "n_records",
        "n_bad",
    )
    assert {content: tuple(rest) for content, *rest in actual} == expected
    accepted = collect_multiset(read_files(spark, folder("accepted")), "content")
    quarantined = collect_multiset(spark.read.parquet(folder("quarantine")), "content")
    assert len(accepted) == 1
    assert accepted + quarantined == collect_multiset(files_df, "content")


def test_quarantine_distributes_files_with_same_verdict_across_tasks(spark, folder):
    # Synthetic pages, all deliberately truncated.
    files_df = create_bronze_files_df(spark, *['[{"id": "a"'] * 40).repartition(4)
    with settings(spark, {"spark.sql.files.minPartitionNum": 4}):
        quarantine_files(files_df, folder("accepted"), folder("quarantine"))
    assert (
        len(list(Path(folder("quarantine/verdict=malformed")).glob("*.parquet"))) == 4
    )
    assert collect_multiset(
        spark.read.parquet(folder("quarantine")), *files_df.columns
    ) == collect_multiset(files_df)


def test_purge_preserves_all_ids(spark, folder):
    rows = [
        make_bronze_file_row(1, [{"id": "a"}, {"id": "b"}], modified_at=at(2, 1)),
        make_bronze_file_row(2, "[", modified_at=at(2, 23)),
        make_bronze_file_row(3, [{"id": "b"}, {}], modified_at=at(1, 23)),
        make_bronze_file_row(4, [{"id": "a"}, {"id": "c"}], modified_at=at(1)),
    ]
    purge_stale_pages(create_dataframe(spark, "bronze_files", rows), folder("purged"))
    expected = {
        (row["file_name"], row["content"]) for row in rows if row is not rows[2]
    }
    assert (
        set(
            collect_multiset(
                read_files(spark, folder("purged")), "file_name", "content"
            )
        )
        == expected
    )


def test_large_page_gap_is_reported_as_range(spark):
    last_page = 2**31 - 1
    files_df = create_dataframe(
        spark,
        "bronze_files",
        [make_bronze_file_row(2, []), make_bronze_file_row(last_page, "[")],
    )
    assert set(collect_multiset(find_page_gaps(files_df))) == {
        (1, 2, 1, 1, 1, 0),
        (1, 2, 3, last_page, last_page - 3, 1),
    }


def test_page_gaps_match_reference_for_skewed_feed(spark, awkward_dir):
    gaps_df = find_page_gaps(read_input(spark, awkward_dir, "bronze_files"), hot_rows=3)
    assert_matches_reference(gaps_df, awkward_dir, "bronze_page_gaps")


def salvage_records_reference(files):
    def parse_number(value):
        is_quoted = isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value)
        return float(value) if is_quoted or type(value) in (int, float) else None

    for file in files:
        content, records, end = file["content"], [], 0
        try:
            while (start := content.find("{", end)) >= 0:
                record, end = json.JSONDecoder().raw_decode(content, start)
                records.append(record)
        except json.JSONDecodeError:
            pass
        is_truncated = content[end:] != "]"
        for position, record in enumerate(records, start=1):
            coordinates = [record.get(axis) for axis in ("longitude", "latitude")]
            if is_truncated or any(
                isinstance(v, str) and parse_number(v) is not None for v in coordinates
            ):
                record_key = (file["feed_id"], file["file_name"], position)
                reason = "cut_file" if is_truncated else "quoted_coordinate"
                yield (
                    *record_key,
                    reason,
                    record.get("id"),
                    record.get("name"),
                    *map(parse_number, coordinates),
                )


def test_salvage_handles_truncation_at_every_offset(spark):
    page = [
        {"id": "a", "name": '}], {"\\', "longitude": "-1.50", "latitude": True},
        {"id": "b", "owner": {"tags": [{"x": "]"}, []]}, "latitude": 1e-7},
        {"name": "🍺é", "longitude": "1e3", "latitude": " 1"},
    ]
    page_json = json.dumps(page, ensure_ascii=False)
    files = [
        make_bronze_file_row(length, page_json[:length])
        for length in range(len(page_json) + 1)
    ]
    recovered_df = salvage(create_dataframe(spark, "bronze_files", files))
    assert recovered_df.columns[4:] == list(RAW_COLUMNS)
    actual = collect_multiset(
        recovered_df, *recovered_df.columns[:4], "id", "name", "longitude", "latitude"
    )
    assert actual == dict.fromkeys(salvage_records_reference(files), 1)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_salvage_matches_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = salvage_records_reference(read_input_rows(data_dir, "bronze_files"))
    assert collect_multiset(bronze_salvage(spark, data_dir)) == dict.fromkeys(
        expected, 1
    )
