"""Incrementally parse and clean published pages, reusing cached records for unchanged files.

A hidden cache table in the bronze directory stores each record with a fingerprint (``stamp``) of
its file's path, size and modification time. Every refresh lists the whole directory and adds one
batch for the files with new fingerprints. The table's commit metadata lists the committed batches.
The cache is rebuilt if it is incomplete or mostly stale.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lauter.functions.cleaning import clean
from lauter.plans.ingest.publication import Publication
from lauter.schema import SILVER_COLUMNS, schema_of
from lauter.sources.bronze import FileListing, parse_chunk_records
from lauter.sources.scratch import materialize
from lauter.sources.tables import Table, as_shuffled

# Increment on any change to parsing or cleaning to invalidate the cached records.
RULES_VERSION = 1

MAX_BATCHES = 50
MAX_FINGERPRINTS_PER_FILE = 3
MAX_BROADCAST_FINGERPRINTS = 2_000_000


def cleaned_records(publication: Publication) -> DataFrame:
    """Return the silver rows for all published pages, updating the cache."""
    schema = schema_of(*SILVER_COLUMNS, "batch", stamp=BinaryType())
    table = Table(
        publication.spark, f"{publication.folder.path}/cleaned", schema, ["batch"]
    )
    listing = publication.listing()
    batches = _committed_batches(table)
    batch_id = uuid.uuid4().hex

    def parse_and_clean(files: FileListing) -> DataFrame:
        chunks = publication.pieces(files).withColumn(
            "stamp", _file_fingerprint("path")
        )
        return clean(parse_chunk_records(chunks, "stamp")).withColumn(
            "batch", F.lit(batch_id)
        )

    if 0 < len(batches) < MAX_BATCHES:
        cached = table.read().filter(F.col("batch").isin(batches))
        current_fingerprints = listing.files.select(
            _file_fingerprint("uri").alias("listed")
        )
        cached_fingerprints = cached.select("stamp").distinct()
        cache_status = materialize(
            cached_fingerprints.join(
                current_fingerprints, F.col("stamp") == F.col("listed"), "left"
            )
        )
        n_cached, n_valid = cache_status.agg(
            F.count("stamp"), F.count("listed")
        ).first()
        if n_cached <= MAX_FINGERPRINTS_PER_FILE * n_valid:
            is_cached = _file_fingerprint("uri") == F.col("stamp")
            changed_files = listing.narrowed(
                lambda files: files.join(cache_status, is_cached, "anti")
            )
            table.put_partitions(
                parse_and_clean(changed_files),
                _commit_metadata(*batches, batch_id),
                as_shuffled,
            )
            added = table.read().filter(F.col("batch") == batch_id)
            stale = cache_status.filter("listed IS NULL").select("stamp")
            if n_cached - n_valid <= MAX_BROADCAST_FINGERPRINTS:
                stale = F.broadcast(stale)
            return (
                cached.join(stale, "stamp", "anti")
                .unionByName(added)
                .select(*SILVER_COLUMNS)
            )
    return (
        table.replace(parse_and_clean(listing), _commit_metadata(batch_id), as_shuffled)
        .read()
        .select(*SILVER_COLUMNS)
    )


def _file_fingerprint(path: str) -> Column:
    """Hash a file's path, size and modification time.

    Held pages are not files, so their fingerprints never appear in the file listing and are valid
    for one refresh only.
    """
    return F.unhex(F.md5(F.concat_ws(" ", path, "size", F.unix_micros("modified_at"))))


def _commit_metadata(*batches: str) -> dict:
    return {"rules": RULES_VERSION, "batches": batches}


def _committed_batches(table: Table) -> list[str]:
    metadata = table.is_finished() and table.mark
    return (
        metadata["batches"] if metadata and metadata["rules"] == RULES_VERSION else []
    )
