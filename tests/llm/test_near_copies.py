"""Near duplicates among pages that share a template, against a comparison of all pairs."""

import itertools
import random

import numpy as np
import pytest

from candlewick.llm import near_dedup


def _pages():
    """Made-up pages: half of each is a common template, some are near copies of others, one is a longer version."""
    draw = random.Random(4)
    words = [f"w{k}" for k in range(5000)]
    template = draw.choices(words, k=110)
    pages = [template + draw.choices(words, k=60) for _ in range(120)]
    for k in range(40):
        copy = list(pages[draw.randrange(60)])
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = "changed"
        pages.append(copy)
    order = draw.sample(range(len(pages)), len(pages))
    return [" ".join(pages[k]) for k in order]


@pytest.mark.parametrize("part", [8192, 7])
def test_links_among_template_pages(spark, monkeypatch, part):
    monkeypatch.setattr(near_dedup, "PART_DOCUMENTS", part)
    texts = _pages()
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, similarity=0.85).collect()}
    assert found == dict(enumerate(label)) and len(set(label)) < len(label)


def test_pairs_at_the_threshold_share_a_band_and_pass_the_sketch():
    draw = np.random.default_rng(6)
    numbers = lambda n: draw.integers(0, 2**63, n).astype(np.uint64)
    sets = []
    for _ in range(1500):  # 340 of 400 shingles shared: similarity 0.85
        common = numbers(340)
        sets += [np.concatenate([common, numbers(30)]), np.concatenate([common, numbers(30)])]
    samples = near_dedup.minhash(sets)
    bands = samples.reshape(-1, 2, near_dedup.BANDS, near_dedup.BAND_ROWS)
    assert (bands[:, 0] == bands[:, 1]).all(axis=2).any(axis=1).all()
    sketches = near_dedup.odd_sketches(samples).reshape(-1, 2, near_dedup.SKETCH_WORDS)
    apart = np.bitwise_count(sketches[:, 0] ^ sketches[:, 1]).sum(axis=1, dtype=int)
    assert (apart <= near_dedup.sketch_distance_limit(0.85)).all()


def test_unlinked_template_pages_form_no_blocks(spark):
    texts = [t for t in _pages()[:100]]
    docs = spark.createDataFrame(list(enumerate(dict.fromkeys(texts))), "id long, text string")
    rows = docs.mapInArrow(near_dedup._sketch_rows, "id long, n_shingles long, digest binary, bands array<long>, sketch array<long>")
    edges = near_dedup.similar_sketches(rows, 0.85).collect()
    sets = {r.id: {tuple(w[i : i + 5]) for w in [r.text.split()] for i in range(len(w) - 4)} for r in docs.collect()}
    assert all(len(sets[a] & sets[b]) > 0.7 * len(sets[a] | sets[b]) for a, b in edges)
