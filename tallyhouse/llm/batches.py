"""Process a corpus in bounded-size batches and join the batches on hashed keys.

A corpus has about as many n-grams as words, and one Spark row per n-gram is several times larger
than the text. Instead, each batch deduplicates its keys and sends one packed row (a *block*) to
each hash partition. The partition responds in the same order, so keys are never shuffled back. Even
a hot key reaches its partition only once per batch.

With millions of batches and partitions, a block would shrink to a single key. Very large corpora
therefore shuffle in two stages through *relays*, each serving one group of batches and one group of
partitions. This limits the fan-out of every sender to the square root of the batch count.

Batch assignment and row order within a batch depend only on the data, so task retries are
deterministic.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.shipping import ship_library
from tallyhouse.llm.tables import make_table_builder
from tallyhouse.operators.groups import union_by_name
from tallyhouse.session import get_shuffle_partitions

MAX_FANOUT = 8 << 20
# Split even a small table into this many batches, as long as each gets 1/16 of the target size.
SPREAD = 32
# Above this batch count, keys are shuffled through relays. The results are the same.
MAX_FAN_OUT = 1 << 14
LABEL_BITS, HOME_BITS = 16, 56

_ROW_BYTES = 32

Fields = Mapping[str, DTypeLike]


class HashBatches:
    """Rows hash-partitioned into batches by their integer `keys`, and sorted by those keys.

    Args:
        payload: The column whose size counts towards `batch_bytes`, the average batch size.
        unique: Whether to deduplicate by `keys`, keeping the greatest row for each.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        *,
        payload: str = "text",
        unique: bool = True,
        batch_bytes: int = MAX_FANOUT,
        spread: int = SPREAD,
    ):
        ship_library(rows.sparkSession)
        size_expr = f"sum(coalesce(octet_length({payload}), 0) + {_ROW_BYTES}L)"
        size_in_batches = (rows.selectExpr(size_expr).first()[0] or 1) / batch_bytes
        self.count = math.ceil(max(size_in_batches, min(16 * size_in_batches, spread)))
        # Salt the hash with the batch count so that previously batched data is distributed evenly.
        batch_id = F.pmod(F.xxhash64(F.lit(self.count), *keys), F.lit(self.count))
        self._tasks = min(self.count, 4 * get_shuffle_partitions(rows.sparkSession))
        self._grouped = self._deal(
            rows.withColumn("batch", batch_id.cast("int")), "batch"
        )
        self._arrange = partial(_arrange, keys=list(keys), unique=unique)

    def _deal(self, rows: DataFrame, id_col: str) -> GroupedData:
        """Group by `id_col` and assign groups to tasks round-robin. Hashing would cause skew."""
        return rows.repartitionById(self._tasks, id_col).groupBy(id_col)

    def map(self, func: Callable[[pa.Table], dict], schema: str) -> DataFrame:
        """Apply `func` to each batch and build a DataFrame from the columns it returns."""
        arrange = self._arrange
        to_table = make_table_builder(schema)
        return self._grouped.applyInArrow(
            lambda rows: to_table(func(arrange(rows))), schema
        )

    def exchange(
        self,
        ask: Callable[[pa.Table], dict[str, np.ndarray]],
        answer: Callable[..., np.ndarray],
        fields: Fields,
    ) -> DataFrame:
        """Shuffle equal keys to the same partition and return one integer per key to each batch.

        Args:
            ask: Returns a batch's distinct 64-bit hashes as ``key``, ascending, and other `fields`.
            answer: Computes responses from one hash partition's `fields` and each entry's ``batch``.
            fields: The dtype each field is serialized as. A narrower key dtype keeps the low bits
                of the hash; the high bits determine its partition.

        Returns:
            The responses, to be materialized and then passed to `map_with`.
        """
        group = 1 if self.count <= MAX_FAN_OUT else math.isqrt(self.count - 1) + 1
        # A block from or to a group carries the group's first id; each entry has a member offset.
        routing = {"member": np.uint16} if group > 1 else {}
        req_fields = {**fields, **routing}
        resp_fields = {"answers": np.int64, **routing}
        requests = self.map(
            partial(_cut, ask, req_fields, self.count, group),
            _packed_schema(req_fields),
        )
        requests = self._relay(requests, req_fields, group, "batch", "part")
        responses = self._receive(
            requests, "part", partial(_build_response, answer, req_fields), resp_fields
        )
        return self._relay(responses, resp_fields, group, "part", "batch").select(
            "batch", "part", "answers"
        )

    def _relay(
        self, blocks: DataFrame, fields: Fields, group: int, sender: str, receiver: str
    ) -> DataFrame:
        """Regroup (sender, receiver group) blocks into (sender group, receiver) blocks."""
        if group == 1:
            return blocks
        relay_id = F.expr(f"int(batch - batch % {group} + part div {group})")
        regroup = partial(_regroup_blocks, fields, group, sender, receiver)
        return self._receive(
            blocks.withColumn("relay", relay_id), "relay", regroup, fields
        )

    def _receive(
        self,
        blocks: DataFrame,
        id_col: str,
        func: Callable[[pa.Table], dict],
        fields: Fields,
    ) -> DataFrame:
        """Group blocks by `id_col` and apply `func` to produce packed rows of `fields`."""
        schema = _packed_schema(fields)
        to_table = make_table_builder(schema)
        return self._deal(blocks, id_col).applyInArrow(
            lambda rows: to_table(func(rows)), schema
        )

    def find_shared(
        self, occurrences: Callable[[pa.Table], tuple[np.ndarray, ...]]
    ) -> DataFrame:
        """Run an `exchange` to find the keys that occur more than once in the corpus.

        `occurrences` returns hashes and a label for each one's region within the batch. The
        response is 0 for a key that occurs once. Otherwise it encodes the key's `home` and grows
        with the logarithm of its frequency. About one unique key in 3,000 is a false positive, as
        only 32 bits of each hash are shuffled; equal keys always get equal responses.
        """
        fields = {"key": np.uint32, "count": np.uint8, "label": np.uint16}
        return self.exchange(
            partial(_count_keys, occurrences), _assign_home_partitions, fields
        )

    def map_with(
        self, answers: Sequence[DataFrame], func: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Like `map`, but also pass `func` the batch's responses, one argument per exchange."""
        arrange = self._arrange
        to_table = make_table_builder(schema)
        topics = range(len(answers))

        def process_batch(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            by_topic = (
                blocks.filter(pc.field("topic") == topic).sort_by("part")
                for topic in topics
            )
            responses = [
                arrays.from_binary(table["answers"], np.int64)[0] for table in by_topic
            ]
            return to_table(func(arrange(rows), *responses))

        blocks = union_by_name(
            answers[topic].withColumn("topic", F.lit(topic)) for topic in topics
        )
        return self._grouped.cogroup(self._deal(blocks, "batch")).applyInArrow(
            process_batch, schema
        )


def home(answers: np.ndarray) -> np.ndarray:
    """Extract each shared key's home partition: the id of the first region that contains it.

    The keys of a duplicated passage mostly share a home. Routing each key's context there
    co-locates all occurrences of the key while shuffling the passage once rather than once per key.
    """
    return answers & (2**HOME_BITS - 1)


def _arrange(rows: pa.Table, keys: list[str], unique: bool) -> pa.Table:
    tiebreakers = [
        (name, "descending") for name in rows.column_names if name not in keys
    ]
    order = pc.sort_indices(
        rows, [*((key, "ascending") for key in keys), *tiebreakers]
    ).to_numpy()
    if unique:
        order = order[arrays.runs(*(rows[key].to_numpy()[order] for key in keys))[:-1]]
    return rows.take(order)


def _packed_schema(fields: Fields) -> str:
    return "batch int, part int, size long" + "".join(
        f", {name} binary" for name in fields
    )


def _pack(
    columns: Mapping[str, np.ndarray], fields: Fields, offsets: np.ndarray
) -> dict:
    downcast = {
        name: columns[name].astype(dtype, copy=False) for name, dtype in fields.items()
    }
    packed = {
        name: arrays.to_binary(values, offsets) for name, values in downcast.items()
    }
    return {"size": np.diff(offsets), **packed}


def _unpack(blocks: pa.Table, fields: Fields) -> dict[str, np.ndarray]:
    return {
        name: arrays.from_binary(blocks[name], dtype)[0]
        for name, dtype in fields.items()
    }


def _cut(
    ask: Callable, fields: Fields, part_count: int, group: int, rows: pa.Table
) -> dict:
    columns = ask(rows)
    partition_ids = (columns["key"] >> 32) * part_count >> 32
    if group > 1:
        columns["member"] = partition_ids % group
        partition_ids -= columns["member"]
    offsets = arrays.runs(partition_ids)
    return {
        "batch": pa.repeat(rows["batch"][0], len(offsets) - 1),
        "part": partition_ids[offsets[:-1]],
        **_pack(columns, fields, offsets),
    }


def _regroup_blocks(
    fields: Fields, group: int, sender: str, receiver: str, blocks: pa.Table
) -> dict:
    """Repack one relay's blocks by receiver, with entries stably sorted by sender."""
    blocks = blocks.sort_by(sender)
    columns = _unpack(blocks, fields)
    senders = blocks[sender].to_numpy()
    order = np.argsort(columns["member"], kind="stable")
    receivers = columns["member"][order].astype(np.int32) + blocks[receiver][0].as_py()
    columns["member"] = np.repeat(senders % group, blocks["size"].to_numpy())
    offsets = arrays.runs(receivers)
    return {
        sender: np.full(len(offsets) - 1, senders[0] - senders[0] % group),
        receiver: receivers[offsets[:-1]],
        **_pack(
            {name: values[order] for name, values in columns.items()}, fields, offsets
        ),
    }


def _build_response(answer: Callable, fields: Fields, blocks: pa.Table) -> dict:
    sizes = blocks["size"].to_numpy()
    columns = _unpack(blocks, fields)
    senders = np.repeat(blocks["batch"].to_numpy().astype(np.int64), sizes)
    senders += columns.pop("member", 0)
    responses = answer(batch=senders, **columns).astype(np.int64, copy=False)
    routing = {
        name: blocks[name] for name in blocks.column_names if name not in columns
    }
    return {
        **routing,
        "answers": arrays.to_binary(responses, arrays.lengths_to_offsets(sizes)),
    }


def _count_keys(occurrences: Callable, rows: pa.Table) -> dict[str, np.ndarray]:
    hashes, labels = occurrences(rows)
    groups = arrays.HashGroups(hashes)
    return {
        "key": groups.keys,
        "count": groups.sizes.clip(max=255),
        "label": groups.first(labels),
    }


def _assign_home_partitions(
    batch: np.ndarray, key: np.ndarray, count: np.ndarray, label: np.ndarray
) -> np.ndarray:
    groups = arrays.HashGroups(key)
    homes = np.minimum.reduceat(
        (batch << LABEL_BITS | label)[groups.places], groups.offsets[:-1]
    )
    log_counts = np.log2(groups.total(count)).astype(np.int64)
    return groups.spread(np.where(log_counts > 0, log_counts << HOME_BITS | homes, 0))
