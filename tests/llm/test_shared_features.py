"""How features travel between texts."""

import numpy as np

from scantrail.llm import repeats, shared_features


def test_packed_features_come_back_in_fewer_bytes():
    rng = np.random.default_rng(5)
    docs = np.repeat(rng.integers(-(1 << 62), 1 << 62, 500), 6)
    features = repeats.short(rng.integers(0, 1 << 62, len(docs)).astype(np.uint64))
    packed = shared_features.homeward(docs, features, 4)
    assert packed.nbytes < 8 * len(docs)
    back, owners, known = shared_features.unpacked(packed)
    assert known.all()
    assert sorted(zip(owners.tolist(), back.tolist())) == sorted(zip(docs.tolist(), features.tolist()))
