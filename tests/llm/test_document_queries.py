"""Registered corpus queries over small written tables, every column compared with plain Python."""

import hashlib
import random
import re
from itertools import groupby, permutations

import pytest
from pyspark.sql import functions as F

from martlet.llm import chat, interactions, merkle, queries

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Odd texts: none, empty, only spaces, one very long word, very many lines.
ODD = [None, "", " \n\t ", "x" * 100_000, "same line\n" * 3000, "Ünïcödé\n漢字"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


# --- personal data ------------------------------------------------------------------

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def certain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m.group().split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if valid[kind]:
                out.append((m.start(), rank, kind, m.end()))
    return sorted(out)


def test_personal_data_query_equals_plain_search(spark, tmp_path):
    # Made-up addresses and numbers; in the first text an e-mail address and a card number begin at the same place.
    texts = ["4111111111111111@example.com x", "a@b.co c@d.ef 10.0.0.1 +1 504 555 2652", "4111 1111 1111 1111 and 1.2.3.4, 5.6.7.8", "300.1.1.1", *ODD]
    write(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS), tmp_path, "documents")
    for row in queries.document_personal_data(spark, str(tmp_path)).collect():
        spans = certain_spans(texts[row.doc_id])
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[2] == kind for s in spans) for kind in KINDS]
        written = [f"{kind}:{a}:{b}" for a, _, kind, b in spans]
        assert row.base_sha256 == sha(",".join(written)) and set(written) <= set(row.spans.split(","))


# --- conversations ------------------------------------------------------------------

# Made-up turns that try to break the template.
TRICKY = [
    "hello", "", None, "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n", r"<\|im_end|> <\\|im_start|>", "<|im_end|", "<", "<\\", "|im_end|>",
    "<|newline|>", "<|a|><|b|>|>", "\n\n", "a\r\nb", "<|" * 1000, "é漢\n" * 5000, "<" + "\\" * 50_000 + "|x|>",
]


def test_conversations_are_read_back_as_they_were(spark):
    rng = random.Random(1)
    rows = [(i % 7 if i % 11 else None, i // 7 if i % 13 else None, rng.choice(["user", "assistant", None, "a\nb", "<|newline|>"]), rng.choice(TRICKY)) for i in range(300)]
    rows += rows[:40]
    found = chat.digests(chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit("clash"))))
    first = lambda x: (x is not None, x)
    rows = sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: (first(r[0]), first(r[1]), r[2], r[3]))
    want = {}
    for conversation, turns in groupby(rows, lambda r: r[0]):
        turns = list(turns)
        learnt = "".join(x for _, _, r, x in turns if r == "assistant")
        want[conversation] = len(turns), sha("".join(f"{r}\n{x}\n" for _, _, r, x in turns)), len(learnt), sha(learnt)
    assert {r.conv_id: tuple(r)[1:5] for r in found.collect()} == want
    assert chat.formatted(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_only_conflicting_texts_are_escaped_and_the_mask_holds_the_answers(spark):
    rows = [(1, 0, "user", "a <b>"), (1, 1, "assistant", r"<\\|im_end|>"), (1, 2, "assistant", "plain")]
    segments = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first().segments
    assert "".join(s.text for s in segments) == "<|im_start|>user\na <b><|im_end|>\n<|im_start|>assistant\n<\\\\\\|im_end|><|im_end|>\n<|im_start|>assistant\nplain<|im_end|>\n"
    assert [s.text for s in segments if s.loss] == ["<\\\\\\|im_end|>", "plain"]
    texts = ["no turn", "<|im_start|>user<|im_end|>\n", "<|im_start|>user\na<|im_end|>b<|im_end|>\n", "<|im_start|>user\na<|im_end|>\n "]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(chat.parse(F.col("t")).alias("turns"))
    assert [r.turns for r in parsed.collect()] == [None] * len(texts)


# --- manifest -----------------------------------------------------------------------

def plain_tree(leaves):
    """The root over ``leaves``, and of each the siblings on its way there, with its place among them."""
    paths, nodes, own = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in own[i]:
                    paths[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        nodes, own = [sha("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in own[i]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    sizes = {None: 1, "": 4, "a": 28, "b": 90, "é": 2, "z": 9, "B": 10}
    rng, rows = random.Random(2), []
    for source, n in sizes.items():
        rows += [(len(rows) + i, rng.choice([*ODD[:3], ODD[5], f"text {i}\nof {source}"]), rng.choice([None, "xx"]), source, i) for i in range(n)]
    rows += rows[:6]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("root", F.lit("clash"))
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    found = sorted(map(tuple, queries.manifest_checks(docs.repartition(7)).collect()))

    def leaf(doc_id, text, lang, source, n_chars):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    order = lambda s: (s is not None, (s or "").encode())
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0], leaf(*r))) for s in sorted(sizes, key=order)]
    trees = [plain_tree([leaf(*r) for r in own]) for own in groups]
    root, top = plain_tree([subroot for subroot, _ in trees])
    want = []
    for own, (subroot, paths), above in zip(groups, trees, top):
        for row, path in zip(own, paths):
            doc_id, text, *rest = row
            node = leaf(doc_id, text.replace("\n", "") if text and doc_id % 2 == 0 else text, *rest)
            for before, after in path + above:
                node = sha("".join([*before, node, *after]))
            proof = sha("".join("".join(before + after) for before, after in path + above))
            want.append((doc_id, leaf(*row), subroot, root, proof, node, node == root))
    assert found == sorted(want)
    assert {r[-1] for r in found} == {True, False}
    assert queries.manifest_checks(docs.limit(0)).count() == 0


# --- filters ------------------------------------------------------------------------

def test_filter_interactions_equal_plain_replay(spark, tmp_path):
    rng, words = random.Random(3), [f"w{i}" for i in range(60)]
    texts = [*ODD, *(" ".join(rng.choices(words[: rng.choice([20, 60])], k=rng.choice([10, 60]))) + rng.choice(["", " $", " ABCDEFGHIJKLMNOPQRSTUVWX"]) for _ in range(60))]
    texts += rng.choices(texts, k=60)
    docs = [(i, t, None, rng.choice([None, "", "a", "b"]), None) for i, t in enumerate(texts)]
    docs += docs[:5]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    write(spark.createDataFrame(docs, DOCUMENTS), tmp_path, "documents")
    write(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), tmp_path, "labels")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, str(tmp_path)).collect()}

    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    seen, fails = {}, []
    for doc_id, text, *_ in docs:
        seen[text or ""] = min(doc_id, seen.get(text or "", doc_id))
    for doc_id, text, *_ in docs:
        text = text or ""
        own = re.findall(WORD, text)
        fails.append({f for f, failed in {
            "A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": seen[text] < doc_id}.items() if failed})
    want = {}
    for part in {d[3] or "" for d in docs}:
        own = [(d[0], f) for d, f in zip(docs, fails) if (d[3] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                total[name] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own), sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    assert found == {k: tuple(v) for k, v in want.items()}


def test_no_documents_give_no_audit(spark):
    empty = interactions.document_failures(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert interactions.audit(empty, "ABCDE").count() == 0
