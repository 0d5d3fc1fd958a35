"""Corpus jobs on small made-up texts, against plain Python where that can state the result."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martlet.llm import decontamination, language, ngram_join, packing, personal_data, quality, sharding, token_counts, toxicity, urls
from martlet.llm.bpe import encoder, encoder_with_special
from martlet.llm.sampling import bounded_sample

#: Odd texts that every job must take: none, empty, only spaces, one letter, one very long word, many equal lines.
ODD = [None, "", " \n\t ", "a", "x" * 200_000, "same line\n" * 3000, "7 7 7", "Ünïcödé  — 漢字"]


def frame(spark, texts, first=0, **more):
    """Documents with made-up texts and a column that clashes with names used inside the jobs."""
    rows = [(first + i, t, "s", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def sentences(seed, syllables, n, words=40):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words)) for _ in range(n)]


def test_language_is_told_on_texts_not_seen(spark):
    english, german = ["the", "ing", "and", "tion", "er"], ["sch", "ung", "ein", "ück", "der"]
    labelled = spark.createDataFrame([(t, "en") for t in sentences(1, english, 60)] + [(t, "de") for t in sentences(2, german, 60)], "text string, lang string")
    model = language.fit(labelled)
    mixed = " ".join(sentences(3, english, 1, 60) + sentences(4, german, 1, 30))
    docs = frame(spark, [*sentences(5, english, 20), *sentences(6, german, 20), mixed, *ODD])
    found = {r.doc_id: r for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in range(41)] == ["en"] * 20 + ["de"] * 20 + ["en"]
    assert [s.lang for s in found[40].spans] == ["en", "de"]
    assert [found[41 + i].lang_pred == "und" for i in range(len(ODD))] == [True, True, True, False, False, False, True, False]
    assert language.with_language(docs, model).columns == docs.columns
    assert language.identify(docs, None, ["doc_id"]).where("lang_pred != 'und'").count() == 0


def test_texts_in_unknown_languages_are_dropped(spark):
    english, german = ["the", "ing", "and", "tion", "er"], ["sch", "ung", "ein", "ück", "der"]
    labelled = spark.createDataFrame([(t, "en") for t in sentences(1, english, 60)] + [(t, "de") for t in sentences(2, german, 60)], "text string, lang string")
    known = [*sentences(5, english, 20), *sentences(6, german, 20), sentences(3, english, 1)[0] + " " + sentences(4, german, 1)[0]]
    unknown = [*sentences(7, ["ภา", "ษา", "ไทย"], 5), *sentences(8, ["wą", "kło", "zy", "pu"], 5), *sentences(9, ["kuu", "ola", "hyp", "vaa"], 5)]
    kept = language.with_language(frame(spark, known + unknown), language.fit(labelled), 0.2)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(known)))


def test_viterbi_equals_plain_search():
    rng = np.random.default_rng(5)
    for penalty in (0.5, 2.0, 6.0):
        scores = rng.normal(0, 1.5, (300, 3)).astype(np.float32)
        bounds = np.concatenate([[0], np.sort(rng.integers(0, 300, 12)), [300]])
        labels = language.viterbi(scores, bounds, penalty)
        for a, b in zip(bounds, bounds[1:]):
            if a == b:
                continue
            value = scores[a].astype(float)
            for t in range(a + 1, b):
                value = np.maximum(value, value.max() - penalty) + scores[t]
            own = labels[a:b]
            reached = scores[np.arange(a, b), own].sum() - penalty * (own[1:] != own[:-1]).sum()
            assert reached == pytest.approx(value.max(), abs=1e-3)


def test_labelling_takes_little_memory():
    rng = np.random.default_rng(0)
    texts = pa.array(sentences(1, ["la", "mi", "do", "re"], 1000, 180))
    scores = rng.normal(0, 0.01, (1 << language.TABLE_BITS, 8)).astype(np.float32)
    model = language.LanguageModel(tuple("abcdefgh"), scores, scores, np.ones((len(language.SCRIPTS), 8), bool))
    language.label_batch(texts[:5], model)
    tracemalloc.start()
    language.label_batch(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 55 * texts.nbytes


def test_samples_stay_bounded_when_a_text_has_very_many_copies(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copy', cast(id as string)) as text")
    n = bounded_sample(docs, F.col("doc_id"), 3000).groupBy("text").count().collect()
    copies = sum(r["count"] for r in n if r.text == "copy")
    assert 2700 < sum(r["count"] for r in n) < 3300 and 800 < copies < 1200
    assert bounded_sample(docs, F.col("doc_id"), 30_000).count() == 30_000


def test_toxicity_is_learnt_from_words(spark):
    rng = random.Random(3)
    clean = sentences(7, ["la", "mi", "do", "re", "so"], 500, 30)
    # Made-up insults stand for toxic words.
    labelled = [(t if i % 3 else f"{t} {rng.choice(['grumf', 'blarg'])} {t[:20]}", int(i % 3 == 0), "xx") for i, t in enumerate(clean)]
    model = toxicity.fit(spark.createDataFrame(labelled[:400], "text string, toxic int, lang string"), lang="lang")
    docs = frame(spark, [t for t, _, _ in labelled[400:]] + ODD)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model, ["doc_id"]).collect()}
    right = sum((scores[i] >= toxicity.OPERATING_POINT) == bool(label) for i, (_, label, _) in enumerate(labelled[400:]))
    assert right >= 95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 100 + len(ODD)
    assert toxicity.fit(spark.createDataFrame([("a", 0)], "text string, toxic int")) is None


def test_classifiers_learn_from_every_labelled_text(spark, monkeypatch):
    # Made-up words stand for texts; one text in each of 20 languages, and ten toxic texts, among 40,000 others.
    docs = spark.range(40_000).selectExpr("id as doc_id", "concat('la mi ', id) as text", "if(id % 2000 = 7, concat('l', id), 'xx') as lang")
    assert len(language.fit(docs).languages) == 21
    monkeypatch.setattr(toxicity, "PACK_BYTES", 200_000)
    docs = docs.withColumn("text", F.expr("if(doc_id % 4000 = 7, 'la grumf', text)"))
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4000 = 7 as int) as toxic")
    model = toxicity.fit(docs, key="doc_id", labels=labels)
    word = toxicity.hashed_words(pa.array(["grumf"]))[0][0]
    # Ten texts have the word, and those that train all count: half of them would not reach this weight.
    assert model.embedding[word, 0] > 1.5


def test_quality_counts_equal_plain_counts(spark):
    texts = [*ODD, "a b c a b c", "x y z\nx y z\n\nq", "#1 & <b>", "é à b"]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in quality.measure(docs, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)
        assert tuple(found[i][c] for c in quality.COUNTS) == want, text


def test_quality_thresholds_follow_the_group(spark):
    rows = [(i, f"l{i % 2}", "s", 100, 500, 40 if i % 2 else 1, 0, 0) for i in range(1000)] + [(2000, "l0", "s", 100, 500, 45, 0, 0), (2001, "l1", "s", 100, 500, 45, 0, 0), (2002, None, None, 100, 500, 1, 0, 0)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    gone = {r.doc_id for r in quality.judge(measured, F.lit(False)).where("not kept").collect()}
    assert gone == {2000}


def test_quality_thresholds_hold_in_a_group_with_much_junk(spark):
    # Made-up counts: three tenths of the texts of one source are a fifth symbols.
    rows = [(i, "l", "bad" if i < 400 else f"s{i % 4}", 100, 500, 100 if i < 120 else i % 5, 0, 0) for i in range(2000)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    assert {r.doc_id for r in quality.judge(measured, F.lit(False)).where("not kept").collect()} == set(range(120))


def test_url_rules_and_models(spark):
    rules = (urls.Rule("allow", "com"), urls.Rule("block", "bad.com", "/x/"), urls.Rule("block", "net", "/x/"))
    known = [f"http://site{i}.com/page" for i in range(200)] + [f"http://spam{i}.net/x/win" for i in range(200)]
    more = ["HTTP://WWW.Bad.COM/x/1?q#f", "http://a.com", "no scheme", None, "", "http://spam7.org/x/win", "http://site9.org/page", "a://b.net?x/://c.com/"]
    pages = spark.createDataFrame(list(enumerate(known + more)), "page_id long, url string")
    found = {r.page_id: r for r in urls.judge(pages, rules, ["page_id"]).collect()}
    odd = [found[400 + i] for i in range(len(more))]
    assert [(r.host, r.path, r.rule) for r in odd] == [("www.bad.com", "/x/1", "bad.com/x/"), ("a.com", "", None), ("", "", None), ("", "", None), ("", "", None), ("spam7.org", "/x/win", None), ("site9.org", "/page", None), ("b.net", "", None)]
    assert (odd[5].verdict, odd[6].verdict) == ("block", "allow")
    assert urls.judge(pages.limit(0), rules, ["page_id"]).count() == 0


def plain_spans(text):
    text, out = text or "", []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            double = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m.group().split(".")), "card": 14 <= len(digits) <= 19 and double % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), personal_data.KINDS.index(kind), kind, m.end()))
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(out))


def test_personal_data_equals_plain_search(spark):
    # Made-up addresses and numbers.
    texts = [*ODD, "é a.b@c.de_x@y.zz @ a@b", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (504) 555-2652 +12 +1 23456789012345678", "1 2 " * 20_000, "a.b-c%" * 20_000, 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"']
    docs = frame(spark, texts)
    found = personal_data.find(docs, ["doc_id"])
    certain = F.filter("spans", lambda s: (s["rank"] < 4) & s["strict"])
    got = {r.doc_id: r.s for r in found.select("doc_id", personal_data.written(certain).alias("s")).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean[0] is None and clean[9 + 1] == "<CARD>, 4111-1111-1111-1112" and clean[9].startswith("<IP>.<IP> 256")


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(11)
    texts = list(ODD)
    for base in sentences(12, ["ba", "ko", "ri", "nu", "te", "si"], 12, 120):
        words = base.split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words) + "q"
            texts.append(" ".join(copy))
    docs = frame(spark, texts)
    rule = ngram_join.Similarity(percent=90, width=3)
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else (t or "").replace("Ü", "Ü"))
        sets.append(set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set())
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, rule).collect()}
    assert found == {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    assert ngram_join.one_of_each(docs, rule).count() == len(set(parent))
    assert ngram_join.near_duplicates(docs.limit(0), rule).count() == 0


def test_families_of_near_copies_are_searched_once(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 20)
    searched, search = [], ngram_join._search
    monkeypatch.setattr(ngram_join, "_search", lambda rows, *rest: searched.append(rows.count()) or search(rows, *rest))
    words = sentences(13, ["ba", "ko", "ri", "nu", "te", "si"], 1, 200)[0].split()
    sent = []
    for n in (100, 400):
        texts = [" ".join([*words[:i], f"changed{i}x{n}", *words[i + 1 :]]) for i in (j % 200 for j in range(n))]
        texts = [f"{t} end{i}" for i, t in enumerate(texts)]
        searched.clear()
        found = ngram_join.near_duplicates(frame(spark, texts), ngram_join.Similarity(percent=90, width=3)).collect()
        assert {r.component_id for r in found} == {0}
        sent.append(sum(searched))
    assert sent[1] < 6 * sent[0]


def test_benchmark_items_are_found_with_edits(spark):
    items = sentences(21, ["qua", "vex", "lom", "pid", "sor", "tan"], 30, 40)
    noise = sentences(22, ["ba", "ko", "ri", "nu"], 60, 200)
    rng, texts, want = random.Random(4), list(ODD), set()
    for i, text in enumerate(noise):
        if i < 30:
            words = items[i].split()
            for _ in range(i % 7):
                words[rng.randrange(40)] = "other"
            text = f"{text[:300]} {' '.join(words).upper()}. {text[300:]}"
            want.add((len(texts), i))
        texts.append(text)
    table = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = decontamination.matches(frame(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.edits <= 8 and texts[r.doc_id][r.start : r.end].isupper() for r in found if r.edits == 0)
    assert decontamination.matches(frame(spark, texts), table.limit(0)).count() == 0


def test_benchmark_items_are_found_without_their_last_words(spark):
    items = sentences(23, ["qua", "vex", "lom", "pid", "sor", "tan"], 30, 40)
    noise = sentences(24, ["ba", "ko", "ri", "nu"], 30, 100)
    cut = [t.split()[: 40 - i % 8 - 1] for i, t in enumerate(items)]
    without_one = [t.split()[: i + 5] + t.split()[i + 6 :] for i, t in enumerate(items)]
    texts = [" ".join(words) for words in cut + without_one] + [f"{n} {' '.join(words)}" for n, words in zip(noise, cut)]
    found = decontamination.matches(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 30) for i in range(90)}
    assert all(r.edits == r.item_id % 8 + 1 for r in found if r.doc_id < 30)


def test_benchmark_recall_at_every_length_and_kind_of_edit():
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda: "".join(rng.choices(letters, k=6))
    change = {
        "replaced": lambda words, i: words.__setitem__(i, word()), "removed": lambda words, i: words.pop(i),
        "inserted": lambda words, i: words.insert(i, word()),
    }
    change["mixed"] = lambda words, i: change[rng.choice(["replaced", "removed", "inserted"])](words, i)
    for length in (15, 29, 40, 80, 200):
        items = [[word() for _ in range(length)] for _ in range(100)]
        index = decontamination.index_items(list(range(100)), [" ".join(x) for x in items], 0.2)
        for kind, edit in change.items():
            texts = []
            for item in items:
                words = list(item)
                for _ in range(length // 5):
                    edit(words, rng.randrange(len(words)))
                texts.append(" ".join([*(word() for _ in range(30)), *words, *(word() for _ in range(30))]))
            found = {(row, i) for row, i, *_ in decontamination.find_in_texts(pa.array(texts), index)}
            assert found <= {(i, i) for i in range(100)} and len(found) >= 95, (length, kind, len(found))


def test_packing_holds_every_token_once(spark):
    texts = [t for t in ODD if t is None or len(t) < 100_000] + sentences(31, ["ba", "ko", "ri"], 50, 300) * 2
    pieces = packing.pack(frame(spark, texts)).collect()
    encode, by_doc, by_sequence = encoder(), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*encode(text or ""), 0] and [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
    for runs in by_sequence.values():
        runs.sort()
        assert [a for a, _ in runs] == np.cumsum([0, *(n for _, n in runs[:-1])]).tolist() and sum(n for _, n in runs) <= 1024
    assert packing.pack(frame(spark, [])).count() == 0


def test_packing_puts_related_documents_together_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20_000)
    subjects = [["ba", "ko", "ri"], ["sch", "ung", "ein"], ["tion", "ing", "the"], ["qua", "vex", "lom"], ["pid", "sor", "tan"], ["mi", "fu", "zel"], ["gra", "nos", "che"], ["wy", "dra", "hup"]]
    texts = [t for i, own in enumerate(subjects) for t in sentences(60 + i, own, 60, 100)] + ["one hot text " * 40] * 600
    pieces = packing.pack(frame(spark, texts)).collect()
    assert {p.doc_id for p in pieces} == set(range(len(texts)))
    shards, met = defaultdict(int), defaultdict(set)
    for p in pieces:
        shards[p.sequence_id >> 40] += p.length
        met[min(p.doc_id // 60, len(subjects))].add(p.sequence_id >> 40)
    assert len(shards) > 8 and max(shards.values()) < 2 * packing.SHARD_TOKENS
    assert all(len(met[i]) <= 4 for i in range(len(subjects))), met


def test_token_ids_equal_those_of_the_json_vocabulary():
    tokenizers = pytest.importorskip("tokenizers")
    other = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["It's  a\n\n test 123 é漢 <|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", *sentences(41, ["the", "ing", "ö"], 5), " " * 50_000 + "x"]:
        assert encoder_with_special()(text) == other.encode(text, add_special_tokens=False).ids


def random_edits(rng, text):
    """Made-up edits, which may touch but don't overlap, and the text after them."""
    places = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 3)))
    edits = [(a, b, rng.choice(["", " ", "x y", " added text that is long" * 3])) for a, b in zip(places[::2], places[1::2])]
    after = text
    for a, b, new in reversed(edits):
        after = after[:a] + new + after[b:]
    return edits, after


def test_counts_follow_edits_of_edited_texts():
    rng, count = random.Random(3), lambda t: len(encoder()(t))
    for _ in range(300):
        text, size = "".join(rng.choice("ab c'd  \n\n1é. ") for _ in range(rng.randint(0, 60))), rng.choice((1, 3, 8))
        starts = token_counts.leaf_starts(text, size)
        sums = token_counts.build([count(text[a:b]) for a, b in zip(starts, [*starts[1:], len(text)])])
        assert sums[1] == count(text)
        for _ in range(6):
            edits, after = random_edits(rng, text)
            text, _ = token_counts.recount(text, starts, sums, edits, count, size)
            assert text == after and sums[1] == count(after)
            assert sums == token_counts.build(sums[len(sums) // 2 :]) and starts == sorted(starts) and len(starts) <= len(sums) // 2


def test_token_trees_take_edit_after_edit(spark):
    rng, count = random.Random(4), lambda t: len(encoder()(t or ""))
    texts = [*ODD, "twice " * 400, "twice " * 400]
    docs = token_counts.count_tokens(frame(spark, texts), ["doc_id", "text", "source"])
    for _ in range(2):
        known = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        changes = {i: random_edits(rng, t or "") if i % 4 else ([], t) for i, t in known.items()}
        rows = spark.createDataFrame([(i, rng.sample(e, len(e)) or None) for i, (e, _) in changes.items()], f"doc_id long, edits {token_counts.EDITS}")
        docs = token_counts.apply_edits(docs.join(rows, "doc_id"), ["doc_id", "source"], go_on=True)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        for r in docs.collect():
            assert (r.text or "") == (changes[r.doc_id][1] or "") and r.n_tokens == count(known[r.doc_id]) and r.n_tokens_edited == count(r.text) == r.tree.sums[1]
            assert changes[r.doc_id][0] or r.n_chars_encoded == 0
    empty = token_counts.count_tokens(frame(spark, []), ["doc_id", "text"]).selectExpr("*", f"cast(null as {token_counts.EDITS}) as edits")
    assert token_counts.apply_edits(empty, ["doc_id"], go_on=True).count() == 0


def test_shards_are_even_and_gapless(spark):
    texts = [*ODD, *["hot copy"] * 2000, *sentences(51, ["ba", "ko", "ri"], 3000, 20)]
    rows = sharding.assign(frame(spark, texts), 6, ["doc_id"]).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    by_shard = rows.groupby("shard")
    small = by_shard["size"].sum().drop(rows.loc[rows["size"].idxmax(), "shard"])
    assert len(by_shard) == 6 and small.max() <= 1.05 * small.min()
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in by_shard)
    assert sharding.assign(frame(spark, []), 6, ["doc_id"]).count() == 0


def test_equal_texts_share_a_shard_where_one_has_room(spark):
    copies = ["too many for one shard " * 4] * 1500 + [f"copies of text {i} " * 5 for i in range(5) for _ in range(250)]
    texts = [*copies, *sentences(52, ["ba", "ko", "ri"], 3000, 20)]
    rows = sharding.assign(frame(spark, texts), 6, ["doc_id", "text"]).toPandas()
    spread = rows.groupby("text")["shard"].nunique()
    assert spread.drop(copies[0]).max() == 1 < spread[copies[0]]
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() <= 1.05 * sizes.min()
