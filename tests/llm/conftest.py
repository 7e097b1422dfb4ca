import os

import pytest
from tokenizers import Tokenizer

from reelgauge.llm import linking
from reelgauge.llm.bpe import DEFAULT_VOCABULARY
from reelgauge.operators import joins
from reelgauge.storage import lineage


@pytest.fixture
def at_scale(configure, monkeypatch):
    """Force large-table code paths on small inputs: shuffle joins, skew handling and many tiles."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lineage, "NARROW_ROWS_PER_TASK", 30)
    monkeypatch.setattr(linking, "PIECE_ROWS", 6)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}")
