"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from quarry.llm.jaccard_join import keep_one_per_group, near_duplicate_classes

SCHEMA = "doc_id long, text string, n_shingles int"


def all_pairs(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_groups_match_all_pairs(spark):
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "ß"]
    passage = draw.choices(vocabulary, k=12)
    texts = [None, "", " \n", "One two", "one  TWO", "a b c d e"]
    for group in range(25):
        base = draw.choices(vocabulary, k=draw.choice([5, 8, 20, 60, 200]))
        if group % 3 == 0:
            base[4:4] = passage
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(copy) // 25))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "\n"]).join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = near_duplicate_classes(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == all_pairs(texts)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(
        [(3, "a b c d e f", 1), (2, "A B C D E F", 1), (2, "other words", None), (5, None, 1), (5, None, 1),
         (None, "no id here", 1), (7, "", 1)], SCHEMA)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(2, "A B C D E F"), (2, "other words"), (5, None), (None, "no id here"), (7, "")], key=str)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
