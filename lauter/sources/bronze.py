"""Bronze layer I/O: one JSON file per page, in one ``feed_id=<id>`` directory per feed.

The id is optional for a single feed, whose files are then stored directly in the bronze directory.

Pages are small, so a large bronze layer contains very many files. Spark's file sources hold the
full file listing on the driver, skip empty files and generate their own output file names. This
module therefore lists, reads and writes whole files in tasks through Arrow file systems. Python
only handles I/O: all parsing is done by Spark. JSON Lines files that are too large for one task
are read with Spark's text source, which splits them.
"""

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.pages import STRICT_JSON, parse_json_lines, parse_page_records
from lauter.schema import RAW_COLUMNS, RAW_SCHEMA
from lauter.session import limit_listing_parallelism, estimate_task_count
from lauter.sources.folders import Folder
from lauter.sources.inputs import SCHEMAS
from lauter.sources.scratch import materialize
from lauter.sources.tables import Table, Transform

FILE_KEY = ["feed_id", "file_name"]

# Approximate chunk size for reading JSON Lines, regardless of file size.
PIECE_BYTES = 2**20

_ENTRY_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "path": pa.string(),
        "globs": pa.list_(pa.string()),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64
_BYTES_PER_TASK = 128 * 2**20
_TRANSFERS_PER_TASK = 8

Batches = Iterable[pa.RecordBatch]
Sources = str | Sequence[str]


@dataclass(frozen=True)
class FileListing:
    """File entries by ``uri``, with the total and maximum file size in bytes before filtering."""

    files: DataFrame
    n_bytes: int
    largest: int

    def narrowed(self, file_filter: Transform) -> Self:
        """Filter the listing. ``file_filter`` can also use ``feed_id`` and ``file_name``."""
        keyed_df = self.files.select("*", *_file_key("path"))
        return replace(self, files=file_filter(keyed_df).drop(*FILE_KEY))


def write_files(files: DataFrame, bronze_dir: str) -> int:
    """Write each (feed_id, file_name, content) row as a file and return the file count.

    Files with the same name are overwritten and all others are left untouched. Each write is
    atomic and idempotent, so task retries and speculative execution are safe.
    """
    folder = Folder(files.sparkSession, bronze_dir)
    folder.create()
    encoded_df = files.select(*FILE_KEY, F.col("content").cast("binary"))
    counts_df = encoded_df.mapInArrow(partial(_write, folder.uri), "n_files bigint")
    return counts_df.agg(F.sum("n_files")).first()[0] or 0


def read_files(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read one (feed_id, file_name, modified_at, content) row per page using ``read_chunks``."""
    return read_chunks(spark, sources).select(*FILE_KEY, "modified_at", "content")


def read_chunks(
    spark: SparkSession, sources: Sources, file_filter: Transform | None = None
) -> DataFrame:
    """Recursively read each distinct file under the given directories or glob patterns as text.

    Each page is one row. JSON Lines files, detected by a leading brace, have ``is_lines`` set and
    are split into chunks of whole lines, numbered by ``piece``. Both formats may be compressed as
    ``.gz``. The other columns are the file's ``path`` and ``size`` and those of ``read_files``.
    Names that start with a dot or underscore are skipped. ``file_filter`` can prune files by
    ``feed_id`` and ``file_name`` before any are opened.

    The listing is materialized, so retried tasks see the same files. Files are repartitioned by
    URI, with the task count based on total size, so a skewed feed is spread across all tasks.
    Uncompressed JSON Lines files too large for one task are split across tasks, one chunk per line.
    """
    listing = list_files(spark, sources)
    return read_listed(listing.narrowed(file_filter) if file_filter else listing)


def list_files(spark: SparkSession, sources: Sources) -> FileListing:
    """List the files that ``read_chunks`` would read."""
    sources = sources if isinstance(sources, list | tuple) else [sources]
    root_entries = [_search_root_entry(spark, str(source)) for source in sources]
    files, n_bytes, max_file_size = _list_files(spark, root_entries)
    return FileListing(
        files.withColumn("uri", F.concat("root", "path")), n_bytes, max_file_size
    )


def read_listed(listing: FileListing) -> DataFrame:
    """Read the files in ``listing`` into the same format as ``read_chunks``."""
    files = listing.files
    n_tasks = estimate_task_count(files.sparkSession, listing.n_bytes, _BYTES_PER_TASK)
    split_threshold = max(listing.n_bytes // n_tasks, PIECE_BYTES)
    split_uris = (
        _splittable_uris(files.filter(F.col("size") > split_threshold))
        if listing.largest > split_threshold
        else []
    )
    unsplit_df = files.filter(~F.col("uri").isin(split_uris)).repartition(
        n_tasks, "uri"
    )
    metadata_schema = "path string, modified_at timestamp, size bigint"
    chunks_df = unsplit_df.dropDuplicates(["uri"]).mapInArrow(
        _load_file_contents,
        f"{metadata_schema}, piece bigint, is_lines boolean, content string",
    )
    if split_uris:
        chunks_df = chunks_df.unionByName(_split_lines(files, split_uris))
    return chunks_df.select(*_file_key("path"), "*")


def read_files_by_key(keys: DataFrame, bronze_dir: str) -> DataFrame:
    """Return each (feed_id, file_name) key with its ``content``, null if the file is missing."""
    lookup_fn = partial(_look_up, Folder(keys.sparkSession, bronze_dir).uri)
    schema = "feed_id bigint, file_name string, content string"
    return keys.select(FILE_KEY).mapInArrow(lookup_fn, schema)


def stream_files(spark: SparkSession, bronze_dir: str, **options: object) -> DataFrame:
    """Stream new files in the ``read_files`` format. Overwritten files are not reprocessed."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, wholetext=True, **options
    )
    path = _source_path()
    modified_at = F.col("_metadata.file_modification_time").alias("modified_at")
    text_df = reader.format("text").load(str(bronze_dir))
    return text_df.select(
        *_file_key(path), modified_at, F.col("value").alias("content")
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse a batch or stream of files into raw records with file columns and 0-based ``position``.

    The schema is fixed: missing and mistyped fields are null and unknown fields are ignored. A
    malformed file produces a single all-null record.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    records = F.posexplode(parse_page_records("content")).alias("position", "record")
    return files.select(*metadata_columns, records).select(
        *metadata_columns, "position", "record.*"
    )


def parse_chunk_records(chunks_df: DataFrame, source_column: str = "path") -> DataFrame:
    """Parse ``read_chunks`` output into raw records, keeping each file's ``source_column``."""
    records = F.when(F.col("is_lines"), parse_json_lines("content")).otherwise(
        parse_page_records("content")
    )
    return chunks_df.select(source_column, F.explode(records).alias("record")).select(
        source_column, "record.*"
    )


def read_json(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read raw records with Spark's JSON source, which also splits large files across tasks.

    ``options`` are passed to the reader. With ``mode="FAILFAST"``, malformed files raise an error.
    """
    reader = spark.read.schema(RAW_SCHEMA).options(**(STRICT_JSON | options))
    with limit_listing_parallelism(spark):
        return reader.json(str(path)).select(*RAW_COLUMNS)


def ingest_log_table(spark: SparkSession, bronze_dir: str) -> Table:
    """Return the table of the last ingest's run outcomes, stored in a path page readers skip."""
    schema = f"{SCHEMAS['fetch_runs']}, attempts int, outcome string, stop_page int"
    return Table(spark, f"{bronze_dir}/_ingest/outcomes", schema)


def _search_root_entry(spark: SparkSession, source: str) -> dict:
    """Build the entry for the root directory of a search, with one glob per level below it."""
    source_folder = Folder(spark, source)
    parts = source.rstrip("/").split("/")
    if source_folder.has():
        root_depth = (
            len(parts)
            - source_folder.file_system.getFileStatus(
                source_folder.hadoop_path()
            ).isFile()
        )
    else:
        root_depth = next(
            (i for i, part in enumerate(parts) if set(part) & set("*?[{")), len(parts)
        )
    root = Folder(spark, "/".join(parts[:root_depth] or ["."]))
    if not root.has():
        raise FileNotFoundError(f"There is no bronze folder at {root.path}")
    return {
        "root": root.uri,
        "path": "",
        "globs": parts[root_depth:],
        "is_folder": True,
    }


def _list_files(
    spark: SparkSession, root_entries: list[dict]
) -> tuple[DataFrame, int, int]:
    """Return the materialized file entries with their total and maximum size in bytes.

    The directories at each level are distributed across tasks.
    """
    folders_df = spark.createDataFrame(
        pa.Table.from_pylist(root_entries, _ENTRY_SCHEMA)
    )
    file_dfs = []
    n_bytes = 0
    max_file_size = 0
    n_folders = len(root_entries)
    while n_folders:
        # Expand two levels per iteration, which covers the feed/file layout in one pass.
        children_df = folders_df.mapInArrow(_expand_folders, folders_df.schema)
        repartitioned_df = children_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(_expand_folders, folders_df.schema)
        )
        stats_df = entries_df.agg(F.count_if("is_folder"), F.sum("size"), F.max("size"))
        n_folders, batch_bytes, batch_max_size = stats_df.first()
        file_dfs.append(entries_df.filter("NOT is_folder"))
        folders_df = entries_df.filter("is_folder")
        n_bytes = n_bytes + (batch_bytes or 0)
        max_file_size = max(max_file_size, batch_max_size or 0)
    return reduce(DataFrame.union, file_dfs), n_bytes, max_file_size


def _splittable_uris(files: DataFrame) -> list[str]:
    """Return the URIs of the uncompressed JSON Lines files in ``files``.

    Paths containing a colon are excluded because Hadoop cannot open them.
    """

    def detect_json_lines(entries: Batches) -> Batches:
        for filesystem, root, entry_group in _group_by_storage(entries):
            for file in entry_group:
                with _open_input_stream(filesystem, root + file["path"]) as stream:
                    if (
                        _is_json_lines(stream.read(PIECE_BYTES))
                        and ":" not in root + file["path"]
                    ):
                        yield pa.record_batch({"uri": [file["uri"]]})

    uncompressed_df = files.filter(~F.col("path").endswith(".gz"))
    return sorted(
        {
            row.uri
            for row in uncompressed_df.mapInArrow(
                detect_json_lines, "uri string"
            ).collect()
        }
    )


def _split_lines(files: DataFrame, uris: list[str]) -> DataFrame:
    """Read the files at ``uris`` as one chunk per line, plus an empty chunk 0 per file."""
    escaped_uris = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri) for uri in uris]
    reader = files.sparkSession.read.options(lineSep="\n", recursiveFileLookup=True)
    lines_df = reader.text(escaped_uris).select(
        _source_path().alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size"),
        (F.monotonically_increasing_id() + 1).alias("piece"),
        F.make_valid_utf8("value").alias("content"),
    )
    deduped_df = files.filter(F.col("uri").isin(uris)).dropDuplicates(["uri"])
    first_chunks_df = deduped_df.select(
        "uri", "modified_at", "size", F.lit(0), F.lit("")
    )
    return lines_df.union(first_chunks_df).withColumn("is_lines", F.lit(True))


def _source_path() -> Column:
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _matches_glob(name: str, glob: str) -> bool:
    if brace_match := re.search(r"\{([^{}]*)\}", glob):
        prefix = glob[: brace_match.start()]
        suffix = glob[brace_match.end() :]
        return any(
            _matches_glob(name, prefix + option + suffix)
            for option in brace_match[1].split(",")
        )
    return fnmatchcase(name, glob.replace("[^", "[!"))


def _feed_folder(root: str, feed_id: int | None) -> str:
    return root if feed_id is None else f"{root}/feed_id={feed_id}"


def _encode_file_name(file_name: str) -> str:
    """Percent-encode a file name unless it is a simple JSON file name.

    This prevents path traversal, hidden files and extensions that imply a compression codec.
    """
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_=-]*\.json", file_name):
        return file_name
    return re.sub(
        r"[^A-Za-z0-9]", lambda match: "%" + match[0].encode().hex("%"), file_name
    )


def _file_key(path: Column | str) -> list[Column]:
    """Extract the ``feed_id`` and the original ``file_name`` from a file path."""
    feed_id = F.regexp_extract(path, r"/feed_id=(-?\d+)/[^/]*$", 1).try_cast("bigint")
    name = F.substring_index(path, "/", -1)
    decoded = F.when(name.contains("%"), F.try_url_decode(name))
    return [feed_id.alias("feed_id"), F.coalesce(decoded, name).alias("file_name")]


def _open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _transfer_concurrently(
    filesystem: fs.FileSystem, transfer_fn: Callable, files: list
) -> list:
    """Apply ``transfer_fn`` to each file, using threads on remote storage to hide I/O latency."""
    if filesystem.type_name == "local":
        return list(map(transfer_fn, files))
    with ThreadPoolExecutor(_TRANSFERS_PER_TASK) as pool:
        return list(pool.map(transfer_fn, files))


def _write(uri: str, files: Batches) -> Batches:
    filesystem, root = _open_storage(uri)
    # Object store uploads are already atomic; elsewhere, write a hidden temp file and rename it.
    needs_temp_file = filesystem.type_name in ("local", "hdfs")

    def write_file(file: dict) -> None:
        parent = _feed_folder(root, file["feed_id"])
        target_path = write_path = f"{parent}/{_encode_file_name(file['file_name'])}"
        if needs_temp_file:
            filesystem.create_dir(parent)
            write_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(write_path, compression=None) as stream:
            stream.write(file["content"])
        if needs_temp_file:
            filesystem.move(write_path, target_path)

    for batch in files:
        _transfer_concurrently(filesystem, write_file, batch.to_pylist())
        yield pa.record_batch({"n_files": [batch.num_rows]})


def _group_by_storage(
    entries: Batches,
) -> Iterator[tuple[fs.FileSystem, str, Iterator[dict]]]:
    rows = (entry for batch in entries for entry in batch.sort_by("root").to_pylist())
    return (
        (*_open_storage(uri), entry_group)
        for uri, entry_group in groupby(rows, itemgetter("root"))
    )


def _expand_folders(entries: Batches) -> Batches:
    """Expand each directory into non-hidden children matching its next glob; pass files through."""

    def expand_entry(
        filesystem: fs.FileSystem, root: str, entry: dict
    ) -> Iterator[dict]:
        if not entry["is_folder"]:
            yield entry
            return
        glob, *remaining_globs = entry["globs"] or [None]
        for child in filesystem.get_file_info(fs.FileSelector(root + entry["path"])):
            name = child.base_name
            is_match = not name.startswith((".", "_")) and (
                glob is None or _matches_glob(name, glob)
            )
            if is_match and not (remaining_globs and child.is_file):
                yield {
                    "root": entry["root"],
                    "path": f"{entry['path']}/{name}",
                    "globs": remaining_globs,
                    "is_folder": not child.is_file,
                    "size": child.size or 0,
                    "modified_at": child.mtime,
                }

    for filesystem, root, entry_group in _group_by_storage(entries):
        children = (
            child
            for entry in entry_group
            for child in expand_entry(filesystem, root, entry)
        )
        for batch in batched(children, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch), _ENTRY_SCHEMA)


def _open_input_stream(filesystem: fs.FileSystem, path: str) -> pa.NativeFile:
    return filesystem.open_input_stream(
        path, compression="gzip" if path.endswith(".gz") else None
    )


def _is_json_lines(start: bytes) -> bool:
    return start.lstrip().startswith(b"{")


def _pieces(filesystem: fs.FileSystem, root: str, file: dict) -> Iterator[dict]:
    with io.BufferedReader(
        _open_input_stream(filesystem, root + file["path"])
    ) as stream:
        buffer, chunk_index = stream.read(PIECE_BYTES), 0
        is_lines = _is_json_lines(buffer)
        metadata = {
            "path": file["uri"],
            "modified_at": file["modified_at"],
            "size": file["size"],
        }
        while buffer or not chunk_index:
            buffer += stream.readline() if is_lines else stream.read()
            content = buffer.decode(errors="replace")
            yield metadata | {
                "piece": chunk_index,
                "is_lines": is_lines,
                "content": content,
            }
            buffer, chunk_index = (
                stream.read(PIECE_BYTES) if is_lines else b""
            ), chunk_index + 1


def _load_file_contents(files: Batches) -> Batches:
    """Read small files in batches, and large or compressed files one chunk at a time."""
    for filesystem, root, entry_group in _group_by_storage(files):
        iter_chunks = partial(_pieces, filesystem, root)
        for batch in batched(entry_group, _FILES_PER_BATCH):
            large_files = [
                f for f in batch if f["size"] > PIECE_BYTES or f["path"].endswith(".gz")
            ]
            if small_file_readers := [
                iter_chunks(file) for file in batch if file not in large_files
            ]:
                yield pa.RecordBatch.from_pylist(
                    sum(
                        _transfer_concurrently(filesystem, list, small_file_readers), []
                    )
                )
            for file in large_files:
                yield from (
                    pa.RecordBatch.from_pylist([chunk]) for chunk in iter_chunks(file)
                )


def _look_up(uri: str, keys: Batches) -> Batches:
    filesystem, root = _open_storage(uri)

    def read_file(key: dict) -> str | None:
        path = f"{_feed_folder(root, key['feed_id'])}/{_encode_file_name(key['file_name'])}"
        try:
            with _open_input_stream(filesystem, path) as stream:
                return stream.read().decode(errors="replace")
        except FileNotFoundError:
            return None

    for batch in keys:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            key_batch = batch.slice(start, _FILES_PER_BATCH)
            contents = pa.array(
                _transfer_concurrently(filesystem, read_file, key_batch.to_pylist()),
                pa.string(),
            )
            yield key_batch.append_column("content", contents)
