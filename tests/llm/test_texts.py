"""Text operations against brute force on small invented rows, odd ones included."""

import hashlib
import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadsight.llm import jaccard, language, packing, quality, suffixes, toxicity, windows
from roadsight.llm.text import held_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("ta", "ve", "si", "", "po")]


def prose(seed: int, n: int) -> str:
    """Invented text of n words; different seeds share no long passage."""
    state, out = seed * 7919 + 13, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(VOCABULARY[state >> 16 & 0xFFFF and (state >> 16) % len(VOCABULARY)])
    return " ".join(out)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    passage = prose(99, 120)
    base = prose(1, 200)
    return list(enumerate([
        base, base, base.replace(" ", "  ", 3), " ".join(base.split()[:-2] + ["other", "end"]),
        prose(2, 30) + "\n" + passage + "\t" + prose(3, 40), prose(4, 60) + " " + passage, passage,
        "word " * 300, "ab " * 25, None, "", " \n ", "one two", "one two", "é" * 500, prose(5, 3000), "ß漢字 😀 " + prose(6, 80),
    ]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns whose names clash with those used inside.
    return spark.createDataFrame(
        [(i, t, "x", 1) for i, t in texts], "doc_id long, text string, id string, start int"
    ).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_repeated_word_windows_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for doc, text in texts:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    rows = windows.remove_repeated_windows(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == expected
    assert all(sum(s["end"] - s["start"] for s in r["removed"]) == r["n_removed"] for r in rows)


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_strings_match_brute_force(docs, texts, length):
    raw = {doc: (text or "").encode() for doc, text in texts}
    times = Counter(b[i : i + length] for b in raw.values() for i in range(len(b) - length + 1))
    expected = {}
    for doc, b in raw.items():
        gone = {j for i in range(len(b) - length + 1) if times[b[i : i + length]] > 1 for j in range(i, i + length)}
        expected[doc] = (len(b), len(gone), sum(i - 1 not in gone for i in gone), bytes(x for i, x in enumerate(b) if i not in gone))
    rows = suffixes.remove_repeated_strings(docs, length=length).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], len(r["removed"]), bytes(r["kept"])) for r in rows} == expected


def test_trie_sorts_suffixes_and_knows_their_common_prefixes():
    strings = [b"banana", b"ban", b"bandana", b"ban", b"b", b"bananas", b"band"]
    order, prefixes = suffixes.trie_order(strings)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings)
    assert prefixes[1:] == [suffixes.common_prefix(a, b) for a, b in itertools.pairwise(ordered)]


def test_similar_texts_match_all_pairs(docs, texts):
    grams = {}
    for doc, text in texts:
        words = WORD.findall(text or "")
        grams[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    group = {doc: doc for doc in grams}
    for a, b in itertools.combinations(grams, 2):
        if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            old, new = sorted((group[a], group[b]))[::-1]
            group = {d: new if g == old else g for d, g in group.items()}
    assert {r["doc_id"]: r["class_id"] for r in jaccard.similar_texts(docs).collect()} == group


def test_edited_copies_join_an_original_in_their_middle(spark):
    # Invented texts: each copy replaces three words of the original, which makes it 0.86 similar to that, but 0.73 to most others.
    original, rows = [f"w{i}" for i in range(200)], []
    for i in range(301):
        changed = set() if i == 150 else {7 + 5 * (i % 12), 67 + 5 * (i // 12 % 12), 127 + 5 * (i * 7 % 13)}
        rows.append((i, " ".join(f"x{i}" if j in changed else w for j, w in enumerate(original))))
    found = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in found} == {0}


def test_groups_of_edited_copies_match_all_pairs(spark):
    # Invented texts: copies of copies with ever more words replaced, some at the same places and by the same word.
    copies = [[f"w{i}" for i in range(150)]]
    for i in range(1, 90):
        copy = list(copies[i * 7919 % len(copies)])
        for j in range(i % 5):
            copy[(i * 31 + j * 47) % 150] = f"x{i % 7}" if i % 2 else f"x{i}"
        copies.append(copy[: 150 - i % 4])
    grams = [set(zip(*(c[k:] for k in range(5)), strict=False)) for c in copies]
    group = list(range(len(copies)))
    for a, b in itertools.combinations(group[:], 2):
        if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    assert 3 < len(set(group)) < 80
    found = jaccard.similar_texts(spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == dict(enumerate(group))


def test_rows_of_a_repeated_id_are_returned_once(spark, texts):
    rows = [(7, texts[0][1]), (7, texts[0][1]), (7, texts[4][1]), (None, texts[0][1]), (8, None), (8, None)]
    found = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["7", "7", "7", "8", "8", "None"]


def test_every_link_within_a_group_is_counted(spark, monkeypatch):
    # Invented texts: copies with up to three words replaced, most of them similar to many others, and two exact copies.
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 16)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(f"x{i}" if j in {(7 * i) % 120, (7 * i + 1 + i % 40) % 120, 60 * (i % 2)} else w for j, w in enumerate(words)) for i in range(60)]
    texts += texts[:2]
    grams = [frozenset(tuple(t.split()[i : i + 5]) for i in range(116)) for t in texts]
    expected = {i: sum(g != other and len(g & other) >= 0.8 * len(g | other) for other in set(grams)) for i, g in enumerate(grams)}
    assert len(set(expected.values())) > 3
    found = jaccard.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["n_links"] for r in found.collect()} == expected


def test_pruning_keeps_similar_pairs():
    least = jaccard.fewest_matches(0.8, 1e-4)
    assert list(least) == sorted(least) and 0 < least[-1] < 0.8 * jaccard.HASHES


def test_packing_round_trip(docs, texts):
    rows = packing.pack_sequences(docs, window=64, waiting=3).collect()
    import os

    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, text in texts:
        packed = b"".join(ids for _, ids in sorted(pieces[doc]))
        ids = [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)]
        assert ids == [*full.encode(text or "", add_special_tokens=False).ids, 0]
    lengths = []
    for placed in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(placed))]
        assert [o for o, _ in sorted(placed)] == ends[:-1]
        lengths.append(ends[-1])
    assert max(lengths) == 64 and sum(n < 64 for n in lengths) <= docs.rdd.getNumPartitions()


def test_closest_fill_is_the_best_subset():
    counts = {7: 2, 11: 1, 20: 3}
    every = [n for n, c in counts.items() for _ in range(c)]
    for room in range(1, 70):
        sums = {sum(s) for k in range(len(every) + 1) for s in itertools.combinations(every, k)}
        assert sum(packing.closest_fill(counts, sorted(counts), room)) == max(s for s in sums if s <= room)


def test_quality_signals_match_brute_force(docs, texts):
    for r in quality.quality_verdicts(docs).collect():
        text = dict(texts)[r["doc_id"]] or ""
        words = WORD.findall(text)
        triples = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(triples)
        repeated = {j for i, t in enumerate(triples) if times[t] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        measured = (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"])
        assert measured == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["base_failed"] and r["kept"])


def test_clean_texts_with_other_sentence_marks_or_none_are_kept(spark):
    # Invented texts: most end sentences with a full stop, some with a danda, an Urdu or Ethiopic stop or not at all, some are faulty.
    def text(i: int, mark: str) -> str:
        return " ".join(f"{w}{mark if j % 10 == 9 else ''}" for j, w in enumerate(f"wort{i}x{k}" for k in range(80)))

    marks = ["."] * 80 + ["\u0964", "\u06d4", "\u1362", "", ""]
    rows = [(i, text(i, m)) for i, m in enumerate(marks)] + [(100 + i, text(i, "").replace(" ", " # ")) for i in range(15)]
    found = {r["doc_id"]: r for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["n_sentence_ends"] for i in range(80, 85)] == [8, 8, 8, 0, 0]
    assert all(r["kept"] == (i < 100) for i, r in found.items())


def test_vote_model_learns_who_is_right():
    clean, faulty = (0, 0, 1), (-1, 0, 0)
    model = quality.fit_votes({clean: 900, faulty: 60, (-1, -1, -1): 40}, ["a", "b", "c"])

    def odds(votes):
        return model.prior + sum(model.weights[r][v] for r, v in zip("abc", votes, strict=True))

    assert odds(clean) > 0 > odds(faulty)
    assert quality.fit_votes({}, ["a"]).prior == 0


def test_quality_plan_is_native(docs):
    plan = quality.good_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_languages_are_told_apart_on_held_out_texts(spark):
    sounds = {"aa": ("ta", "ka", "ra"), "bb": ("oth", "ing", "er"), "cc": ("ß", "ü", "sch")}
    rows = [
        (i, " ".join(sounds[k][(i * j + j * j) % 3] + sounds[k][(i + j) % 3] for j in range(40)), k)
        for i, k in enumerate(sorted(sounds) * 20)
    ]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", "aa"), (902, "ka", None)], "doc_id long, text string, lang string")
    trees = language.learn_languages(table.where(~held_out(F.col("doc_id"))))
    found = {r["doc_id"]: r for r in language.identify_languages(table, trees).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert found[902]["lang_pred"] == "aa" and 0 <= found[902]["score"] <= 1


def test_toxicity_finds_the_telling_word(spark):
    # Invented texts; "grobian" stands for an insult.
    rows = [(i, prose(i + 10, 40) + (" grobian" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    table = spark.createDataFrame([*[r[:2] for r in rows], (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(901, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table, labels, ~held_out(F.col("doc_id")), "doc_id", "text")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.3) == bool(y) for i, _, y in rows)
    assert 0 <= scores[900] < 0.3


def test_empty_tables(no_docs):
    for result in (
        windows.remove_repeated_windows(no_docs), suffixes.remove_repeated_strings(no_docs), jaccard.similar_texts(no_docs),
        packing.pack_sequences(no_docs), quality.quality_verdicts(no_docs), quality.good_documents(no_docs),
        language.identify_languages(no_docs, language.learn_languages(no_docs)),
    ):
        assert result.count() == 0


def test_checksum_of_kept_words(docs):
    row = windows.remove_repeated_windows(docs).where("doc_id = 12").select(F.sha2("kept", 256).alias("s")).first()
    assert row["s"] == hashlib.sha256(b"one two").hexdigest()


def test_texts_without_repeated_strings_stay_whole(spark):
    texts = [(i, f"{i} " * 300) for i in range(3)] + [(3, None)]
    found = suffixes.remove_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string"), length=1000).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in found} == {i: t or "" for i, t in texts}
