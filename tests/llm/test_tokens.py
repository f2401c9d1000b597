import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quizcrate.llm import tokens
from quizcrate.llm.queries import TOKENIZER_FILE


@pytest.mark.parametrize("n_slots", [1, 7, 1 << 16])
def test_cached_token_ids_match_tokenizer_despite_slot_collisions(monkeypatch, n_slots):
    vocabulary = tokens.Vocabulary.load(TOKENIZER_FILE, 2)
    rng = random.Random(0)
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", n_slots)
    encoder = tokens._Encoder(vocabulary.definition)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    # Synthetic words that differ only in padding, or only beyond the cache key width.
    long_words = [
        " internationalisation"[:length] + suffix
        for length in range(13, 18)
        for suffix in "xy"
    ]
    parts = [" a", " a\0", " ", "\n", " 🙂🙃🫠", "é", *long_words]
    batches = [
        ["".join(rng.choices(parts, k=length)) for length in range(30)]
        for _ in range(5)
    ]
    for texts in [[""], [" a"], [" a"], *batches]:
        ids, offsets = encoder.encode(pa.array(texts))
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:stop].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )
