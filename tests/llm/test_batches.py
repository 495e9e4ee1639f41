"""Test the exchange of keys between batches, both direct and through intermediate relays."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import arrays, batches
from tallyhouse.llm.batches import LABEL_BITS, HashBatches, home
from tallyhouse.llm.tables import select_texts_with_id
from tallyhouse.llm.text import Texts
from tallyhouse.sources.scratch import scratch_table
from tests.llm.corpora import documents, random_text


@pytest.mark.parametrize("fan_out, rows_per_batch", [(batches.MAX_FAN_OUT, 23), (1, 5)])
def test_duplicate_keys_resolve_to_first_batch(
    spark, monkeypatch, fan_out, rows_per_batch
):
    def extract_keys(batch):
        hashes = Texts.of(batch["text"]).words().ngrams(1)
        return hashes, np.zeros(len(hashes), np.int64)

    def expand_responses(batch, responses):
        hashes, _ = extract_keys(batch)
        return {
            "key": hashes.view(np.int64),
            "batch": np.full(len(hashes), batch["batch"][0].as_py()),
            "answer": arrays.HashGroups(hashes).spread(responses),
        }

    monkeypatch.setattr(batches, "MAX_FAN_OUT", fan_out)
    rows = [
        (doc_id, random_text(doc_id, 400) if doc_id % 3 else None)
        for doc_id in range(45)
    ]
    hash_batches = HashBatches(
        select_texts_with_id(documents(spark, rows)), batch_bytes=20_000, spread=23
    )
    responses = scratch_table(hash_batches.find_shared(extract_keys))
    actual = hash_batches.map_with(
        [responses], expand_responses, "key long, batch long, answer long"
    ).collect()

    key_counts = Counter(row.key for row in actual)
    first_batch_by_key = dict(
        sorted(((row.key, row.batch) for row in actual), reverse=True)
    )
    assert len(actual) == 30 * 400
    assert [
        home(row.answer) >> LABEL_BITS if row.answer else None for row in actual
    ] == [
        first_batch_by_key[row.key] if key_counts[row.key] > 1 else None
        for row in actual
    ]
    assert (
        max(Counter(row.batch for row in responses.collect()).values())
        == rows_per_batch
    )
