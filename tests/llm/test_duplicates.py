"""Near-duplicate groups of texts and vectors, and recurring lines, against brute force."""

import random

import numpy as np
import xxhash

from graphmatch.llm import line_templates, simhash, vector_groups

random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=5)) for _ in range(400)]


def smallest_reachable(match, ids):
    label = np.array(ids)
    while True:
        low = np.where(match, label[None, :], 1 << 60).min(axis=1)
        if (low == label).all():
            return label.tolist()
        label = low


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_text_groups_match_all_pairs(spark):
    texts = [None, "", " \n", "One two", "ONE TWO"]
    for _ in range(60):
        words = random.choices(WORDS, k=300)
        texts.append(" ".join(words))
        for _ in range(random.choice([0, 0, 3])):  # near copies
            words[random.randrange(300)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[5]] * 50
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, fp int")
    rows = simhash.near_duplicate_groups(docs).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fp % 2**64 for r in rows] == prints
    prints = np.array(prints, np.uint64)
    want = smallest_reachable(np.bitwise_count(prints[:, None] ^ prints) <= 4, range(len(texts)))
    assert [r.component_id for r in rows] == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(WORDS[:50])
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text), (None, "alone")], "doc_id bigint, text string")
    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 7), (7, 7), (7, 7), (9, 7)]
    assert [tuple(r) for r in simhash.keep_one_per_group(docs.orderBy("text")).orderBy("doc_id").collect()] == [(None, "alone"), (7, text)]


def test_small_tiles_give_the_same_links(spark):
    numbers = [random.getrandbits(63) for _ in range(40)]
    numbers += [n ^ 1 << b for n in numbers[:20] for b in (3, 40)]
    fps = spark.createDataFrame([(n,) for n in set(numbers)], "fp bigint")
    groups = [simhash.group_labels(simhash.fingerprint_links(fps, tile_rows=n)).collect() for n in (2, 2048)]
    assert sorted(groups[0]) == sorted(groups[1]) and len(groups[0]) == 60


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    vectors = [*centres, *(centres[:20].repeat(9, axis=0) + 0.1 * rng.standard_normal((180, 16))), *centres[:3].repeat(5, axis=0)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [float("inf"), 1.0], [1.0, 2.0], [2.0, 4.0], [1e30, 2e30]]
    data = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(data, "vec_id bigint, embedding array<float>, node string")
    rows = vector_groups.near_duplicate_vectors(table, window=40).orderBy("vec_id").collect()
    n = len(vectors)
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    match = unit @ unit.T >= 0.9
    assert [r.n_links for r in rows[:n]] == (match.sum(axis=1) - 1).tolist()
    assert [r.component_id for r in rows[:n]] == smallest_reachable(match, range(n))
    assert [r.n_links for r in rows[n:]] == [0] * 6 + [2] * 3
    assert [r.component_id - n for r in rows[n:]] == [0, 1, 2, 3, 4, 5, 6, 6, 6]
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert vector_groups.near_duplicate_vectors(table.limit(0)).count() == 0


def test_links_are_counted_in_groups_larger_than_a_window(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((3, 16))
    noise = np.repeat([0.12, 0.3, 0.25], [300, 300, 20])  # all linked; partly linked; a small group
    vectors = centres.repeat([300, 300, 20], axis=0) + noise[:, None] * rng.standard_normal((620, 16))
    vectors = np.concatenate([vectors, vectors[:5], vectors[300:305]]).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    rows = vector_groups.near_duplicate_vectors(table, window=8, tile_rows=64).orderBy("vec_id").collect()
    assert [r.n_links for r in rows] == want


def test_passes_grow_with_the_table():
    passes = [vector_groups.passes_for(n) for n in (0, 1000, 10**6, 10**8)]
    assert passes[0] == passes[1] == vector_groups.PASSES < passes[2] < passes[3]


def test_recurring_lines_stay_in_one_document(spark):
    notice = "Printed on 3 May by the office of records for all who may ask for it again"
    own = [" ".join(random.choices(WORDS, k=20)) for _ in range(3)]
    texts = [
        (1, f"{own[0]}\n{notice}\nso it is"),
        (2, f"{own[1]}\n{notice.replace('3', '17')}\nso it is\nthe end"),  # another number
        (3, f"{notice.replace('records', 'archives')}"),  # another field
        (4, f"{own[2]}\n{own[2]}\n\nthe end"),
        (5, None),
        (6, ""),
        (None, f"{own[0]}\nonly here, twice over"),
        (None, "only here, twice over"),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id bigint, text string, version string")
    found = line_templates.drop_recurring_lines(docs)
    assert found.columns == docs.columns
    want = [texts[0], (2, f"{own[1]}\nthe end"), (3, ""), (4, f"{own[2]}\n{own[2]}\n"), *texts[4:6], (None, "only here, twice over"), (None, "only here, twice over")]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(want, key=str)
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def left_of(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.text for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_lines_with_several_changed_words_recur(spark):
    words = random.choices(WORDS, k=60)
    edited = [f"new{'x' * i}" if i % 12 == 7 else w for i, w in enumerate(words)]  # one in every fifth of the line
    other = words[:2] + random.choices(WORDS, k=58)
    texts = left_of(spark, " ".join(words) + "\nPosted by Alice in News", " ".join(edited) + "\nPosted by Bob in News", " ".join(other))
    assert texts[1:] == ["", " ".join(other)]



def test_most_similar_lines_of_one_leaf_are_found(spark):
    """Recall against comparing every line with all earlier ones."""
    draw = random.Random(9)
    lines = [["in", "the", *draw.choices(WORDS, k=draw.choice([8, 13, 28]))] for _ in range(1500)]
    for line in draw.sample(lines, 300):  # edited copies, up to just below and just above the limit
        changed = draw.sample(range(2, len(line)), int(len(line) * draw.choice([0.1, 0.2, 0.25])))
        lines.append([f"new{i}x" if i in changed else w for i, w in enumerate(line)])
    by_hand = {
        j for j, b in enumerate(lines) if any(len(a) == len(b) and sum(map(str.__eq__, a, b)) >= 0.8 * len(b) for a in lines[:j])
    }
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id bigint, text string")
    found = {row.doc for row in line_templates.recurring_lines(docs).collect()}
    assert not found - by_hand and len(found) >= 0.98 * len(by_hand)


def test_lines_unlike_the_first_of_their_group_are_found(spark):
    """Earlier lines with half of a line's words must not hide a later one with nearly all of them."""
    draw = random.Random(11)
    line = draw.choices(WORDS, k=18)
    half = [[w if draw.random() < 0.5 else f"other{'x' * k}{'y' * i}" for i, w in enumerate(line)] for k in range(60)]
    lines = [["in", "the", *words] for words in [*half, line, ["edited", *line[1:9], "twice", *line[10:]]]]
    by_hand = {j for j, b in enumerate(lines) if any(sum(map(str.__eq__, a, b)) >= 0.8 * len(b) for a in lines[:j])}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id bigint, text string")
    assert 61 in by_hand
    assert {row.doc for row in line_templates.recurring_lines(docs).collect()} == by_hand


def test_rows_of_numbers_recur_only_exactly(spark):
    rows = ["12 40 7", "3 9 88", "1 2 3 4 5 6 7 8 9 10 11 12", "1 2 3 4 5 6 7 8 9 10 11 13"]
    assert left_of(spark, f"{rows[0]}\n{rows[2]}", f"{rows[1]}\n{rows[3]}\n12  40 7") == [f"{rows[0]}\n{rows[2]}", f"{rows[1]}\n{rows[3]}"]



def test_lines_of_few_tokens_recur(spark):
    passage = "春天来了，山上的花都开了，孩子们在河边唱歌。"
    assert left_of(spark, f"{passage}\nRead more\n}}", f"{passage}\nRead more\n}}\n7", "8") == [f"{passage}\nRead more\n}}", "}\n7", "8"]



def test_many_recurring_lines_in_one_text(spark):
    lines = [f"line {w} {v} again" for w in WORDS[:50] for v in WORDS[:60]]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines, "and one more"]))], "doc_id bigint, text string")
    assert line_templates.drop_recurring_lines(docs).where("doc_id = 2").first().text == "and one more"
