from collections import defaultdict

from marketlens.llm import jobs
from marketlens.llm.near_copies import PIECE, copy_keys
from tests.llm.helpers import documents


def words(name, count):
    return [f"{name}{k}" for k in range(count)]


def test_near_copies_share_a_key():
    text = words("w", 300)
    keys = set(copy_keys(" ".join(text)))
    for at in range(0, 300, 20):
        assert keys & set(copy_keys(" ".join([*text[:at], "changed", *text[at + 1:]])))
        assert not keys & set(copy_keys(" ".join(words(f"v{at}x", 300))))
    assert copy_keys("One\n two") == copy_keys("one TWO") != copy_keys("two one")
    assert copy_keys(None) == copy_keys(" \n") == []
    long = words("w", 3 * PIECE)
    assert len(set(copy_keys(" ".join(long))) & set(copy_keys(" ".join([*long, "end"])))) > 15


def test_near_copies_go_into_different_sequences(spark):
    """Texts that differ in one word, from different sources, among others."""
    text = words("w", 200)
    texts = [" ".join([*text[:k], "changed", *text[k + 1:]]) for k in range(0, 200, 20)] + [" ".join(words(f"v{k}x", 200)) for k in range(10)]
    inside = defaultdict(list)
    for r in jobs.packed(documents(spark, texts, source=[f"s{k}" for k in range(20)])).collect():
        inside[r.sequence_id].append(r.doc_id)
    assert sorted(d for s in inside.values() for d in s) == list(range(20))
    assert all(sum(d < 10 for d in s) <= 1 for s in inside.values())
    assert max(map(len, inside.values())) > 2
