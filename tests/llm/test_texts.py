"""Page text, fingerprints, token pieces, near-duplicates and benchmark leaks."""

import hashlib
import os
import random

import pyarrow as pa
import pytest

from churnscope.llm import decontaminate, fingerprints, html_text, near_duplicates, pieces


def test_main_text_leaves_page_furniture_out():
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>Accept"
        "</div><article><header>By me</header><h1>A &amp; B</h1><p>One<b>two</b>\n three<p>Four.<script>var a='</p>'</script>"
        "<div id='comments'>First!</div></article><aside>More</aside><footer>&copy;</footer>"
    )
    assert html_text.main_text(page) == "A & B Onetwo three Four."
    plain = "<body><div><a>x</a> <a>y</a></div>" + "<p>Some longer text of the page.</p>" * 5 + "<div class=footer>z</div>"
    assert "Some longer text of the page. Some" in html_text.main_text(plain)
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""


@pytest.mark.parametrize("wrapper", ["form", "div class='content-sidebar-wrap'", "div class='has-sidebar'", "form><div id='nav-page'"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_main_text_in_a_wrapper_is_kept(wrapper, element):
    text = " ".join(f"<p>Paragraph {i} of the text that the page is about.</p>" for i in range(6))
    comments = "<div id='comments'>" + "<div class='comment'><article>I agree with all of it.</article></div>" * 20 + "</div>"
    inner = f"<div class='sidebar'>Latest posts</div><{element}>{text}<span class='ad'>Buy!</span></{element}>{comments}"
    page = f"<body><nav>Home</nav><{wrapper}>{inner}</div></form><footer>End</footer></body>"
    if element == "div":
        page = page.replace("article>", "p>")
    assert html_text.main_text(page) == " ".join(f"Paragraph {i} of the text that the page is about." for i in range(6))


STORY = " ".join(f"Paragraph {i} of the text that the page is about, with some more words." for i in range(6))


@pytest.mark.parametrize(
    ("inside", "beside", "more"),
    [
        ("", "<article class='comment'><p>I read all of this and agree with every single word.</p></article>", ""),
        ("", "<article><h3><a href=x>Next story</a></h3><p>What happened then</p><a href=x>Read on</a></article>", ""),
        ("<div class='share-price-table'><table><tr><td>Price of a share in the first quarter<td>12.50</table></div>", "", " Price of a share in the first quarter 12.50"),
        ("<div id='search-results'><p>The search for the lost ship gave no results for years.</p></div>", "", " The search for the lost ship gave no results for years."),
        ("<section class='related-work'><p>Others have measured it <a href=x>before</a> with other tools.</p></section>", "", " Others have measured it before with other tools."),
        ("<div class='related'><a href=x>Ten other things that you must read today</a> <a href=y>More</a></div><div class='share'>Share</div>", "", ""),
    ],
)
def test_marks_and_class_names_only_weigh_in(inside, beside, more):
    paragraphs = "".join(f"<p>{s.strip()}.</p>" for s in STORY.split(".") if s)
    page = f"<body><nav>Home</nav><article>{paragraphs}{inside}</article>{beside}<footer>End</footer></body>"
    assert html_text.main_text(page) == STORY + more


def test_fingerprints_follow_the_order_of_keys(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 7)
    draw = random.Random(2)
    texts = {i * 3: "".join(draw.choice("abcdé 🙂") for _ in range(draw.randint(0, 300))) for i in range(60)}
    texts[30] = texts[33] = "the same text " * 9
    texts[36] = None
    found = fingerprints.fingerprint_with_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5))
    found = {r.doc_id: r for r in found.collect()}
    keys = sorted(texts)
    assert sorted(found) == keys
    for key, following in zip(keys, keys[1:] + keys[:1]):
        edited = fingerprints.swap_tail(texts[key] or "", texts[following] or "")
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[key].n_chars == len(texts[key] or "")
        assert 0 <= found[key].near_next <= 1
    assert found[30].fingerprint == found[33].fingerprint and found[30].near_next == 1


@pytest.mark.parametrize("unigram", [False, True])
def test_pieces_equal_the_library(unigram):
    library = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = pieces.read_model()
    if unigram:  # the same pieces with made-up scores that are exact in single precision
        spec = library.sentencepiece_model_pb2.ModelProto.FromString(model)
        spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
        for number, piece in enumerate(spec.pieces):
            piece.score = -4 - (number * 7919 % 4096) / 1024
        model = spec.SerializeToString()
    draw = random.Random(4)
    texts = ["", " ", "a    b", "\n\n  hello   world  ", "日本語🙂", "\x00\x01 é", "a" * 50, " " * 40, "x==== ////"]
    texts += ["".join(draw.choice("  aeintsrhTo\n,.-=🙂ñ") for _ in range(draw.randint(1, 80))) for _ in range(1500)]
    table = pieces.PieceTable(model)
    tokens, starts = pieces.Encoder(table).encode(pa.array(texts))
    theirs = library.SentencePieceProcessor(model_proto=model)
    found = [tokens[a:b].tolist() for a, b in zip(starts, starts[1:])]
    if unigram:  # several ways may share the best score
        def total(ids):
            return sum(theirs.get_score(i) for i in ids if not theirs.is_byte(i))

        assert [total(a) for a in found] == pytest.approx([total(b) for b in theirs.encode(texts)])
    else:
        assert found == theirs.encode(texts)
    assert pieces.decode(table, tokens, starts).to_pylist() == texts


def test_very_long_words_equal_the_library():
    library = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = pieces.read_model()
    draw = random.Random(7)
    letters = "".join(draw.choice("aeintsrhldou") for _ in range(200_000))
    texts = [letters, letters[:2561], letters[:2560] + " x", "a" * 9001, "=" * 5003, "abcde" * 1500, "ABCDEFGHIJKLMNOP0123456789+/" * 300, " " * 4000 + "end"]
    tokens, starts = pieces.Encoder(pieces.PieceTable(model)).encode(pa.array(texts))
    theirs = library.SentencePieceProcessor(model_proto=model)
    for text, a, b in zip(texts, starts, starts[1:]):
        assert tokens[a:b].tolist() == theirs.encode(text)


def test_encoding_keeps_columns_and_marks_what_does_not_decode(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = spark.createDataFrame([(1, "hello", 7), (2, None, 8), (3, "a▁b", 9)], "doc_id long, text string, n_tokens int")
    found = pieces.encode_texts(rows, pieces.read_model()).orderBy("doc_id").collect()
    assert [r.round_trip for r in found] == [True, True, False] and found[1].token_ids == []


def jaccard(a, b):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(8)
    base = [[f"w{draw.randint(0, 400)}" for _ in range(80)] for _ in range(25)]
    texts = []
    for words in base:
        for _ in range(4):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(80)] = "edit"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 5 + ["two words", "two words", "", ""]
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert len(found) == len(texts) + 1
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a == b:
                assert found[i].class_id == found[j].class_id
            if a and b and jaccard(a, b) >= 0.8:
                assert found[i].group_id == found[j].group_id
    assert len({r.group_id for r in found.values()}) >= 27  # unrelated texts stay apart
    kept = near_duplicates.keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.group_id for r in found.values()})
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_leaks_are_found_when_edited(spark):
    draw = random.Random(6)

    def word():
        return "".join(draw.choice("abcdefgh") for _ in range(5))

    items = [(i, " ".join(word() for _ in range(30))) for i in range(5)] + [(8, "too short"), (9, None)]
    edited = items[1][1].split()
    edited[4], edited[15] = "other", "words"
    del edited[22]
    noise = " ".join(word() for _ in range(60))
    rows = [(1, f"{noise} {items[0][1].upper()}! {noise}"), (2, f"{noise} {' '.join(edited)}"), (3, noise), (4, None), (5, "too short"), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()} == {(1, 0), (2, 1)}
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()) == [3, 4, 5, 6]
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0
