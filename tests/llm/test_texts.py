"""Word hashes do not depend on where a text lies or how it is cut into blocks."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from eventflow.llm import texts


@given(st.lists(st.text("ab é\n", max_size=40), max_size=6), st.integers(1, 9))
def test_blocks_change_no_hash(parts, block):
    encoded = [part.encode() for part in parts]
    whole = texts.Words(encoded).hashes
    before, texts.HASH_BLOCK = texts.HASH_BLOCK, block
    tables = dict(texts._powers)
    texts._powers.clear()
    try:
        cut = texts.Words(encoded).hashes
    finally:
        texts.HASH_BLOCK = before
        texts._powers.clear()
        texts._powers.update(tables)
    assert (cut == whole).all()
    words = [word for part in encoded for word in part.split()]
    assert len(whole) == len(words) and len(np.unique(whole)) == len(set(words))
