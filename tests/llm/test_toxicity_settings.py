"""The choice of toxicity settings by cross-validation."""

from __future__ import annotations

import random
import zlib

from cinespark.llm.toxicity import Settings
from cinespark.llm.toxicity_settings import GRID, compare_settings


def held_out(i: int) -> bool:
    return zlib.crc32(str(i).encode()) % 4 == 2


def test_settings_are_compared_without_held_out_labels(spark):
    # The insult is an invented word.
    chance = random.Random(3)
    words = [f"{a}{b}" for a in ("re", "mo", "ta", "li") for b in ("na", "sil", "ko", "ter", "dun")]
    toxic = {i: i % 5 == 0 for i in range(150)}
    texts = [(i, " ".join(chance.sample([*chance.choices(words, k=30), *["grumpf"] * (2 * toxic[i])], 30 + 2 * toxic[i]))) for i in toxic]
    docs = spark.createDataFrame([*texts, (500, None)], "doc_id long, text string")

    def compare(labels: dict[int, int | None]):
        return compare_settings(docs, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int"))

    labels = {i: int(own) for i, own in toxic.items()} | {500: 0, 501: None}
    found = compare(labels)
    losses = [loss for loss, _ in found]
    assert losses == sorted(losses) and losses[0] < 0.2
    assert len({settings for _, settings in found}) == len(found)
    assert all(value in tried for _, settings in found for value, tried in zip(settings, GRID, strict=True))
    assert isinstance(found[0][1], Settings)
    # Other labels on held-out documents change nothing.
    assert compare({i: 1 - label if held_out(i) and label is not None else label for i, label in labels.items()}) == found
    assert compare({i: 0 for i in toxic}) == []
