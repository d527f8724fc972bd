"""Compare a hash at every word position against the whole corpus while shuffling only a few bytes per word.

Exploding to one row per word would be many times the size of the text. Instead, documents are partitioned into
*shards* of bounded size, and hashes into the same number of *buckets*. A shard sends each bucket one *packet*: a
row holding its distinct hashes for that bucket as a binary array. Buckets respond only for the relevant hashes.
A shard has the same rows in every pass, so it can map responses back to its words without shuffling positions,
and a retried task produces the same packets.

Hashes are deduplicated per shard, so even a passage found in a third of all documents cannot overload its bucket.
Rows are sharded by id. If an id (including null) has enough rows to overload a shard, those rows are salted to
spread them across all shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from catalog_press.llm.arrays import run_start_mask
from catalog_press.llm.worker_memory import tidy
from catalog_press.operators.skew import Lookup
from catalog_press.sources.shipping import ship_library
from catalog_press.sources.workspace import store

# Bytes of text per shard. A task needs about 30x this much memory; larger shards produce fewer, larger packets.
SHARD_BYTES_CONF = "spark.catalogPress.shardBytes"
# Above this many shards, direct packets would be nearly empty, so they are routed through a relay stage.
DIRECT_SHARDS_CONF = "spark.catalogPress.directShards"
PACKET_SCHEMA = "receiver int, sender int, entries binary"

_DEFAULTS = {SHARD_BYTES_CONF: 4 * 1024 * 1024, DIRECT_SHARDS_CONF: 16_384}
_BYTES_PER_ROW = 64
_KEY_BITS = np.uint64(32)


def entry_dtype(**fields: str) -> np.dtype:
    """Build a structured dtype with the ``shard`` and ``bucket`` routing fields followed by the given fields."""
    return np.dtype([("shard", "<u4"), ("bucket", "<u4"), *fields.items()])


@dataclass(frozen=True)
class Routing:
    """Routes hashes to buckets. If ``span`` is above 1, each relay serves that many senders and receivers."""

    buckets: int
    span: int = 1

    def slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to slots, with the bucket in the upper 32 bits and the key in the lower 32 bits."""
        return (hashes >> _KEY_BITS) % np.uint64(
            self.buckets
        ) << _KEY_BITS | hashes.astype(np.uint32)

    def send(
        self,
        shard_rows: pa.Table,
        slots: np.ndarray,
        layout: np.dtype,
        **fields: np.ndarray,
    ) -> pa.Table:
        """Build a shard's outgoing packets, with one entry per slot holding its ``key`` and the given fields."""
        entries = np.empty(len(slots), layout)
        routing_fields = {
            "shard": shard_rows["shard"][0].as_py(),
            "bucket": slots >> _KEY_BITS,
            "key": slots,
        }
        for name, values in (routing_fields | fields).items():
            entries[name] = values
        return _pack_entries(entries, "bucket", "shard", self.span)


@dataclass(frozen=True)
class Shards:
    """Sharded documents: rows with ``doc_id``, ``text``, a ``shard`` number and an ``is_spread`` flag if salted."""

    rows: DataFrame
    routing: Routing

    @classmethod
    def of(cls, docs: DataFrame) -> Shards:
        spark = docs.sparkSession
        ship_library(spark)
        shard_bytes, max_direct_shards = (
            int(spark.conf.get(key, str(default))) for key, default in _DEFAULTS.items()
        )
        df = docs.withColumns({"lot": xxhash64("doc_id"), "is_spread": lit(False)})
        row_bytes = zeroifnull(octet_length("text")).cast("long") + _BYTES_PER_ROW
        is_skewed = F.sum(row_bytes) - F.max(row_bytes) > shard_bytes / 2
        key_stats = df.groupBy("lot").agg(
            F.sum(row_bytes).alias("size"), is_skewed.alias("is_crowded")
        )
        total_bytes, has_skew = key_stats.agg(
            F.sum("size"), F.max("is_crowded")
        ).first()
        if has_skew:
            df = _salt_skewed_rows(
                df, Lookup(key_stats.filter("is_crowded").select("lot"), ["lot"])
            )

        num_shards = math.ceil((total_bytes or 1) / shard_bytes)
        routing = Routing(
            num_shards,
            span=(
                1
                if num_shards <= max_direct_shards
                else math.ceil(math.sqrt(num_shards))
            ),
        )
        return cls(
            df.withColumn("shard", pmod("lot", lit(num_shards)).cast("int")).drop(
                "lot"
            ),
            routing,
        )

    def map(self, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply ``func`` to each shard's rows to produce its packets."""
        return self._grouped().applyInArrow(
            lambda rows: tidy(func)(rows), PACKET_SCHEMA
        )

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each shard's rows with the response packets addressed to it and apply ``func``."""
        cogrouped = self._grouped().cogroup(self._dealt(responses, "receiver"))
        return cogrouped.applyInArrow(
            lambda rows, packets: tidy(func)(rows, packets), schema
        )

    def answer(
        self,
        packets: DataFrame,
        func: Callable[[np.ndarray], np.ndarray],
        request_dtype: np.dtype,
        response_dtype: np.dtype,
    ) -> DataFrame:
        """Apply ``func`` to each bucket's entries and send the result's ``response_dtype`` fields to the shards."""
        span = self.routing.span

        def build_responses(requests: pa.Table) -> pa.Table:
            return _pack_entries(
                func(unpack_entries(requests, request_dtype))[
                    list(response_dtype.names)
                ].astype(response_dtype),
                "shard",
                "bucket",
                span,
            )

        buckets = self._dealt(
            self._relayed(packets, request_dtype, "bucket", "shard"), "receiver"
        )
        return self._relayed(
            buckets.applyInArrow(build_responses, PACKET_SCHEMA),
            response_dtype,
            "shard",
            "bucket",
        )

    def _relayed(
        self,
        packets: DataFrame,
        layout: np.dtype,
        receiver_field: str,
        sender_field: str,
    ) -> DataFrame:
        if self.routing.span == 1:
            return packets
        relays = packets.groupBy("receiver", "sender")
        return relays.applyInArrow(
            lambda group: _pack_entries(
                unpack_entries(group, layout), receiver_field, sender_field, 1
            ),
            PACKET_SCHEMA,
        )

    def _grouped(self) -> GroupedData:
        # Every pass groups the same columns, so Spark shuffles the text only once per query.
        return self._dealt(self.rows, "shard")

    def _dealt(self, df: DataFrame, id_col: str) -> GroupedData:
        """Partition shards or buckets round-robin. They are few and equal in size, so hashing would cause skew."""
        num_partitions = min(
            self.routing.buckets,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)


def unpack_entries(packets: pa.Table, layout: np.dtype) -> np.ndarray:
    """Deserialize packets into a single array of entries."""
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(layout.itemsize, -1)
        for payload in packets["entries"].to_pylist()
    ]
    return np.frombuffer(b"".join(planes.T.copy() for planes in byte_planes), layout)


def get_entry_slots(entries: np.ndarray) -> np.ndarray:
    return entries["bucket"].astype(np.uint64) << _KEY_BITS | entries["key"]


def _salt_skewed_rows(df: DataFrame, skewed_keys: Lookup) -> DataFrame:
    """Give each row with a skewed ``lot`` its own key, materialized to stay stable across passes and retries."""
    salt_columns = {
        "lot": xxhash64(monotonically_increasing_id()),
        "is_spread": lit(True),
    }
    salted = store(skewed_keys.join(df, "left_semi").withColumns(salt_columns))
    return skewed_keys.join(df, "left_anti").unionByName(salted.rows)


def _pack_entries(
    entries: np.ndarray, receiver_field: str, sender_field: str, span: int
) -> pa.Table:
    """Serialize entries into packets using byte stream split encoding, so that non-hash fields compress well."""
    receivers, senders = (
        entries[name].astype(np.int32) // span
        for name in (receiver_field, sender_field)
    )
    order = np.argsort(receivers, kind="stable")
    starts = np.flatnonzero(run_start_mask(receivers[order]))
    entry_bytes = (
        entries.view(np.uint8).reshape(-1, entries.itemsize).take(order, axis=0)
    )
    payloads = [
        entry_bytes[start:end].T.copy().tobytes()
        for start, end in pairwise([*starts, len(order)])
    ]
    addresses = {"receiver": receivers[order[starts]], "sender": senders[order[starts]]}
    return pa.table(addresses | {"entries": pa.array(payloads, pa.binary())})
