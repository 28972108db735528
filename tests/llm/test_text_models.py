"""Languages, toxicity, secrets, benchmark leaks and token counts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm import decontamination, language, queries, secrets, token_counts, toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose

ENGLISH = "the house stands near the river and the children play with their old dog every morning "
GERMAN = "das Haus steht neben dem Fluss und die Kinder spielen jeden Morgen mit ihrem alten Hund "
RUSSIAN = "дом стоит рядом с рекой и дети играют каждое утро со своей старой собакой "


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(ENGLISH * 3, "en"), (GERMAN * 3, "de"), (RUSSIAN * 3, "ru"), ("ignored", None), (None, "en")]
    return language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_mixed_text_has_spans_in_order(spark, languages):
    text = ENGLISH * 2 + GERMAN * 2 + RUSSIAN
    docs = documents(spark, [text, *ODD_TEXTS]).withColumn("score", F.lit("clash"))
    found = {r.doc_id: r for r in language.identify_languages(docs, languages).collect()}
    assert [s.lang for s in found[0].lang_spans] == ["en", "de", "ru"]
    assert text[found[0].lang_spans[2].start:found[0].lang_spans[2].end] == RUSSIAN.strip()
    assert [found[k].lang_pred for k in range(1, 5)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_languages(docs.limit(0), languages).count() == 0


def test_signs_without_letters_have_no_language(spark, languages):
    docs = documents(spark, ["\u0940\u0902 \u0301", "\u0915\u0940"])
    found = language.identify_languages(docs, languages).orderBy("doc_id").collect()
    assert found[0].lang_pred == "und" and found[1].lang_pred != "und"


def test_shortcut_and_search_find_the_best_path():
    draw = np.random.default_rng(2)
    for _ in range(300):
        scores = draw.normal(0, 2, (draw.integers(1, 7), 3)).astype(np.float32)
        path = language.best_path(scores, 2.5)

        def value(p):
            return scores[np.arange(len(p)), p].sum() - 2.5 * np.count_nonzero(np.diff(p))

        every = np.array(np.meshgrid(*[range(3)] * len(scores))).reshape(len(scores), -1).T
        assert value(path) == pytest.approx(max(map(value, every)), abs=1e-4)


def test_languages_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    found = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert found.score.between(0, 1).all()
    assert found.predicted[found.toxic == 1].mean() > 0.8
    assert found.toxic[found.predicted == 1].mean() > 0.8


def test_toxicity_takes_odd_rows_and_finds_late_windows(spark):
    clean = [prose(k, 40) for k in range(60)]
    bad = [prose(100 + k, 20) + " zorgle zorglex " + prose(200 + k, 20) for k in range(40)]  # made-up insults
    docs = documents(spark, clean + bad)
    labels = spark.createDataFrame([(k, int(k >= 60)) for k in range(100)] + [(3, None), (4, 0)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    asked = [prose(900, 3000) + " zorgle zorglex zorgle " + prose(901, 3000), prose(902, 60), *ODD_TEXTS]
    scores = documents(spark, asked).select(toxicity.toxicity_column(F.col("text"), model).alias("s")).collect()
    assert scores[0].s > 0.5 > scores[1].s
    assert all(0 <= r.s <= 1 for r in scores)
    empty = toxicity.fit_toxicity(docs, labels.limit(0))
    assert 0 <= toxicity.score_texts(["word"], empty)[0] <= 1


def test_network_gradients_match_differences():
    draw = np.random.default_rng(0)
    lengths = draw.integers(1, 6, 9)
    words = toxicity.Words(draw.integers(1, 40, 9), draw.integers(1, 40, lengths.sum()), lengths)
    at = draw.integers(0, 9, (5, toxicity.WINDOW))
    real = np.arange(toxicity.WINDOW) < draw.integers(1, 33, (5, 1))
    toxic = draw.integers(0, 2, 5)
    weights = {k: v.astype(np.float64) for k, v in toxicity._start_weights().items()}
    weights |= {k: draw.normal(size=weights[k].shape) for k in ("words", "letters")}

    def loss(w):
        odds = toxicity._forward(w, toxicity.word_inputs(w, words)[at] * real[..., None], real)[0]
        return np.mean(np.log1p(np.exp(odds)) - toxic * odds)

    grads = toxicity.gradients(weights, words, at, real, toxic)
    used = {"words": words.rows[0], "letters": words.letters[0]}
    for name, values in weights.items():
        place = tuple(draw.integers(0, n) for n in values.shape)
        place = (used[name], *place[1:]) if name in used else place
        up, down = ({**weights, name: values.copy()} for _ in range(2))
        up[name][place] += 1e-4
        down[name][place] -= 1e-4
        assert (loss(up) - loss(down)) / 2e-4 == pytest.approx(grads[name][place], rel=1e-3, abs=1e-7)


def test_a_text_scores_as_its_most_toxic_window():
    weights = toxicity._start_weights()
    draw = np.random.default_rng(1)
    weights |= {k: draw.normal(size=weights[k].shape).astype(np.float32) for k in ("words", "letters")}
    for seed, count in enumerate((1, 31, 32, 33, 48, 49, 200)):
        words = prose(seed, count).split()
        starts = range(0, max(1, count - toxicity.WINDOW + toxicity.STRIDE), toxicity.STRIDE)
        alone = [toxicity.score_texts([" ".join(words[k:k + toxicity.WINDOW])], weights)[0] for k in starts]
        assert toxicity.score_texts([" ".join(words)], weights)[0] == pytest.approx(max(alone), abs=1e-5)


# The credentials below are made up for the tests.
SECRET_TEXTS = [
    'Token = "abcDEF123456789"', "passwd: short", "api_key='x" + "y" * 20 + "'", "AKIA" + "Z" * 14, "AKIA" + "Z" * 13,
    "deadbeef" * 4 + "g", "secret=token=abcdefghijklmnop", "toKen : " + "0123456789abcdef" * 2, "ſecret=abcdefghijklmnop",
    "😀 password=abcdefghijkl", 'x = "Zq8#kP0v!mW2"\ndb_password_main = x\n', 'auth_token := "Zq8#k" + "P0v!mW2$"',
    'name = "Zq8#kP0v!mW2"', *ODD_TEXTS]


def test_pattern_spans_follow_their_definition(spark):
    # The definition: leftmost matches of the open patterns, short ones dropped afterwards.
    patterns = {"assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    found = {r.doc_id: r for r in secrets.secret_digest(secrets.scan_secrets(documents(spark, SECRET_TEXTS))).collect()}
    for k, text in enumerate(SECRET_TEXTS):
        spans = sorted((m.start(), n, m.end(), kind) for n, (kind, (p, group, least)) in enumerate(patterns.items())
                       for m in re.finditer(p, text or "") if len(m[group]) >= least)
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        assert found[k].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [found[k][f"n_{kind}"] for kind in patterns] == [sum(s[3] == kind for s in spans) for kind in patterns]
        assert all(part in found[k].spans.split(",") for part in listed.split(",") if part)


def test_literals_are_judged_by_the_name_they_reach():
    def values(text):
        return [text[a:b] for a, b, *_ in secrets.assigned_literals(text)]

    assert values('x = "Zq8#kP0v!mW2"\ndb_password_main = x\n') == ["Zq8#kP0v!mW2"]
    assert values('auth_token := "Zq8#k" + "P0v!mW2$"') == ["Zq8#k", "P0v!mW2$"]
    assert values('title = "Zq8#kP0v!mW2"') == []
    assert values('password = "<your password>"') == []


# The credentials below are made up for the tests.
@pytest.mark.parametrize("text", [
    "Note: pwd=Zq8kP0vmW2x9", "Note: pwd = Zq8kP0vmW2x9", 'Note: pwd="Zq8kP0vmW2x9"', "see:user=bob:pwd=Zq8kP0vmW2x9",
    "url: db://host/?pwd=Zq8kP0vmW2x9", 'Note: x="Zq8kP0vmW2x9"\npwd = x'])
def test_assignments_inside_unquoted_values_are_read(text):
    assert [text[a:b] for a, b, *_ in secrets.assigned_literals(text)] == ["Zq8kP0vmW2x9"]
    whole = "pwd=abc=" + "Zq8kP0vmW2x9"
    assert [whole[a:b] for a, b, *_ in secrets.assigned_literals(whole)] == ["abc=Zq8kP0vmW2x9"]


# The credentials below are made up for the tests.
@pytest.mark.parametrize("text", [
    'password: str = "{}"', 'const apiKey: string = "{}";', 'password: Optional[str] = "{}"', 'let token = `{}`',
    'password = """{}"""', 'password = f"{}"', 'pwd = b"{}"', 'pwd = ("{}")', 'password = \\\n  "{}"', 'password:\n  "{}"',
    'password = os.getenv("X", "{}")', 'connect(user="bob", password="{}")', "don't use pwd='{}' it's bad",
    'c = {{"user": "Mq3tR8wYk1z5", "password": "{}"}}', '{{\\"password\\": \\"{}\\"}}', "x = '{}'\npassword = $x"])
def test_assignments_of_many_languages_are_read(text):
    text = text.format("Zq8kP0vmW2x9")
    assert [text[a:b] for a, b, *_ in secrets.assigned_literals(text)] == ["Zq8kP0vmW2x9"]


@pytest.mark.parametrize("part", ["pwd=", "pwd = ", 'pwd="', "pwd=(", "pwd='a'+", '\\"pwd', "pwd=[a,", "a.b-"])
def test_long_chains_take_time_in_proportion(part):
    began = time.process_time()
    secrets.find_secrets("token " + part * 80_000)
    assert time.process_time() - began < 5


def _changed(text: str, edits: int, seed: int) -> str:
    draw, chars = random.Random(seed), list(text)
    for at in draw.sample(range(len(chars)), edits):
        chars[at] = draw.choice(["", chars[at] + "q", "z"])
    return "".join(chars)


def test_items_are_found_with_edits_up_to_the_budget(spark):
    items = [prose(k, 25) for k in range(8)] + ["too short", None, " \n"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(50 + k, 30)}\n {_changed(t, int(0.05 * len(t)), k).upper()} {prose(80 + k, 9)}"
             for k, t in enumerate(items[:8])]
    texts += [items[3] + "  " + items[3], _changed(items[2], 40, 1), prose(99, 300), "too short", *ODD_TEXTS]
    docs = documents(spark, texts).withColumn("item_id", F.lit("clash"))
    for block in (1 << 20, 300):
        found = decontamination.find_benchmark_items(docs, benchmark, block_bytes=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(8)] + [(8, 3), (8, 3), (11, 8)]
        place = next(r for r in found if r.doc_id == 5)
        assert decontamination.best_match(decontamination.normalise(items[5]), decontamination.normalise(
            texts[5][place.start:place.end]))[0] == place.distance
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [9, 10, *range(12, len(texts))]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(0, "Who wrote Emma?"), (1, "red ants"), (2, "谁写了红楼梦")],
                                      "item_id long, text string")
    texts = ["Q: who  wrote\nEmma? A: Austen", "who wrote Emmas?", "scared ants", "red antsy", "(red ants)",
             "请问谁写了红楼梦呢", "scared ants, red ants"]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id, texts[r.doc_id][r.start:r.end], r.distance)
             for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(0, 0, "who  wrote\nEmma?", 0), (4, 1, "red ants", 0), (5, 2, "谁写了红楼梦", 0),
                     (6, 1, "red ants", 0)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [1, 2, 3]


def test_bit_parallel_distance_is_the_edit_distance():
    draw = random.Random(3)
    for _ in range(300):
        pattern = "".join(draw.choice("ab") for _ in range(draw.randint(1, 9)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 15)))
        row = [0] * (len(text) + 1)
        for p, char in enumerate(pattern, 1):
            last, row = row, [p]
            for t, other in enumerate(text, 1):
                row.append(min(last[t] + 1, row[-1] + 1, last[t - 1] + (char != other)))
        distance, end = decontamination.best_match(pattern, text)
        assert distance == min(row) and row[end] == distance


def test_token_tree_counts_like_a_full_encoding(spark):
    encoding = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    draw, letters = random.Random(1), "ab  \n'sl1.é中，_\x1c\u00a0́"
    for trial in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 40)))
        tree = token_counts.TokenTree(text, encoding, segment=1 + trial % 9)
        for _ in range(4):
            start = draw.randint(0, len(text))
            end = draw.randint(start, min(len(text), start + 6))
            new = "".join(draw.choice(letters) for _ in range(draw.randint(0, 4)))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.total == len(encoding.encode_ordinary(text))
    texts = [*ODD_TEXTS, prose(1, 900)]
    edits = F.when(F.length("text") > 4, F.array(F.struct(F.lit(1).alias("start"), F.lit(3).alias("end"), F.lit("..").alias("text"))))
    found = token_counts.count_after_edits(documents(spark, texts).withColumn("edits", edits)).collect()
    for row, text in zip(found, texts):
        text = text or ""
        assert row.n_tokens == len(encoding.encode_ordinary(text))
        after = text[:1] + ".." + text[3:] if len(text) > 4 else text
        assert row.n_tokens_after == len(encoding.encode_ordinary(after))
    assert found[-1].n_reencoded < len(texts[-1]) / 4


def test_edits_stay_local_in_any_kind_of_text():
    encoding = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    draw = random.Random(4)
    chinese = "".join(chr(draw.randint(0x4E00, 0x9FA5)) + ("，" if k % 20 == 0 else "") for k in range(50_000))
    table = "\n".join(f"{draw.random():.6f}\t{draw.randint(0, 999)}" for _ in range(4_000))
    code = "\n".join(f"    x{k}=f(y[{k}],z)+{k};" for k in range(3_000))
    for text in (chinese, table, code):
        tree, again = token_counts.TokenTree(text, encoding), 0
        for start in sorted(draw.sample(range(len(text) - 9), 60), reverse=True):
            text = text[:start] + "[redacted]" + text[start + 8:]
            again += tree.replace(start, start + 8, "[redacted]")
        assert tree.total == len(encoding.encode_ordinary(text)) and again < len(text)


def test_redactions_cover_personal_data(spark):
    # Made-up contact data and one very long word.
    texts = ["Ask jo.doe+x@mail.example.org or +49 (30) 1234567.", "x" * 400_000 + " a@b.cd", "😀 12345678901 😀", None, ""]
    found = queries.redaction.with_redactions(documents(spark, texts)).orderBy("doc_id").collect()
    pieces = [[r.text[e.start:e.end] for e in r.edits or []] for r in found]
    assert pieces == [["jo.doe+x@mail.example.org", "+49 (30) 1234567"], ["a@b.cd"], ["12345678901"], [], []]


def test_token_counts_after_redaction_over_the_tables(spark, odd_dir):
    encoding = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = queries.token_counts_after_redaction(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.n_tokens == len(encoding.encode_ordinary(texts[r.doc_id]))
        pieces = re.sub(queries.redaction.PERSONAL, "[redacted]", texts[r.doc_id], flags=re.ASCII)
        assert r.n_tokens_after == len(encoding.encode_ordinary(pieces))
