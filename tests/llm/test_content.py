import datetime
import hashlib
import itertools
import re
import time
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vecmatch.llm.language_id import identify_languages, train_languages
from vecmatch.llm.page_text import extract_pages, main_text, minimum_cut
from vecmatch.llm.pseudonyms import pseudonymise
from vecmatch.llm.queries import document_languages
from vecmatch.llm.sharding import shard_by_bytes
from vecmatch.llm.vector_search import Space, nearest_by_product, search_lists


def test_language_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert len(got) > 200 and np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.98


def test_language_of_odd_texts(spark):
    rows = [("the cat and the dog " * 9, "en"), ("der Hund und die Katze " * 9, "de"), (None, "en"), ("12 !", None), ("", None), ("und die Hunde", None)]
    docs = spark.createDataFrame([(t, x, 5) for t, x in rows], "text string, lang string, score int")
    got = identify_languages(docs, train_languages(docs)).collect()
    assert [r["lang_pred"] for r in got] == ["en", "de", "und", "und", "und", "de"]
    assert {r["lang_pred"] for r in identify_languages(docs, {}).collect()} == {"und"}


# All personal data here is made up for the test.
def test_pseudonyms_keep_format_and_links(spark):
    texts = [
        "card 4111 1111 1111 1111, again 4111111111111111", "not a card: 4111111111111112", "on 2024-02-29, not 2023-02-30",
        "call +1 (212) 555-0147 from 10.20.30.40", "jo.doe@mail.example.com", None, "", "plain text, version 2.0 of 1999.",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in pseudonymise(docs, "key").collect()}
    first, second = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), again (\d{16})", got[0][0]).groups()
    assert first.replace(" ", "") == second != "4111111111111111"
    digits = [int(d) for d in second]
    assert sum(digits[1::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[::2]) in range(0, 200, 10)
    assert got[1] == (texts[1], 0) and got[2][0].endswith("not 2023-02-30") and got[2][1] == 1
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} from (\d{1,3}\.){3}\d{1,3}", got[3][0]) and got[3][1] == 2
    assert "jo.doe" not in got[4][0] and [got[i] for i in (5, 6, 7)] == [(None, 0), ("", 0), (texts[7], 0)]


def _replaced(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r["text"] for r in pseudonymise(docs, "key").orderBy("i").collect()]


def test_years_keep_four_digits(spark):
    assert _replaced(spark, ["9999-12-31", "until 31.12.9999", "0001-01-01", "12/31/9999"]) == ["9999-12-31", "until 31.12.9999", "0001-01-01", "12/31/9999"]
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\d", t) for t in _replaced(spark, ["9900-05-05", "0100-02-03", "1899-12-31"]))


def test_dates_with_slashes_stay_different(spark):
    years = (1920, 1960, 1999, 2000, 2004, 2039)
    texts = sorted({f"{a:02d}/{b:02d}/{y}" for y in years for m in range(1, 13) for d in range(1, 32 if m in (1, 3, 5, 7, 8, 10, 12) else 31 if m != 2 else 30 - (y % 4 > 0)) for a, b in ((m, d), (d, m))})
    new = _replaced(spark, texts)
    assert len(set(new)) == len(texts) and sum(a == b for a, b in zip(texts, new)) < 5
    assert all(re.fullmatch(r"\d\d/\d\d/\d{4}", t) for t in new)


# These addresses and account numbers are made up for the test.
def test_long_addresses_and_accounts(spark):
    mail = "a" * 65 + "@" + "sub." * 12 + "example.com"
    accounts = ["GB29 NWBK 6016 1331 9268 19", "DE89370400440532013000", "DE88370400440532013000"]
    texts = [mail, "from 2001:db8::8a2e:370:7334.", "at 12:30:45 std::vector a::b", *accounts, "x@" + "1." * 20_000, "%" * 100_000]
    new = _replaced(spark, texts)
    assert re.fullmatch(r"user\d{12}@example\.invalid", new[0])
    assert re.fullmatch(r"from fd[0-9a-f]{2}(:[0-9a-f]{4}){7}\.", new[1]) and new[2] == texts[2] and new[5:] == texts[5:]
    assert re.fullmatch(r"GB\d\d NWBK( \d{4}){3} \d\d", new[3]) and new[3] != texts[3] and re.fullmatch(r"DE\d{20}", new[4])
    for account in new[3:5]:
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_pseudonyms_need_a_key(spark):
    with pytest.raises(ValueError):
        pseudonymise(spark.createDataFrame([("a",)], "text string"), "")


def _plain_permutation(high, low, highs, lows, kind):
    for i in range(1, 9):
        half = low if i % 2 == 0 else high
        number = int(hashlib.sha256(f"key|{kind}|{i}|{half}".encode()).hexdigest()[:15], 16)
        high, low = ((high + number) % highs, low) if i % 2 == 0 else (high, (low + number) % lows)
    return high, low


def test_pseudonyms_against_a_plain_version(spark):
    numbers = [f"{i * 7919 % 900 + 100}-{i % 90 + 10}-{i * 31 % 9000 + 1000}" for i in range(200)]
    days = [datetime.date(1950, 1, 1) + datetime.timedelta(days=97 * i) for i in range(200)]

    def social(n):
        digits = n.replace("-", "")
        high, low = _plain_permutation(int(digits[:4]), int(digits[4:]), 10**4, 10**5, "social")
        new = f"{high:04d}{low:05d}"
        return f"{new[:3]}-{new[3:5]}-{new[5:]}"

    def moved(day):
        first = datetime.date(1920, 1, 1)
        high, low = _plain_permutation(*divmod((day - first).days, 487), 90, 487, "date")
        return str(first + datetime.timedelta(days=high * 487 + low))

    assert _replaced(spark, numbers) == list(map(social, numbers))
    assert _replaced(spark, list(map(str, days))) == list(map(moved, days))


def test_pseudonyms_of_odd_tables(spark):
    assert pseudonymise(spark.createDataFrame([], "text string"), "key").collect() == []
    day = "born 1980-02-03 " * 20_000
    row = pseudonymise(spark.createDataFrame([(day, "x")], "text string, n_replaced string"), "key").first()
    assert row["n_replaced"] == 20_000 and len(set(row["text"].split())) == 2 and len(row["text"]) == len(day)


# These phone numbers are made up for the test.
@pytest.mark.parametrize("number", ["+1 (212) 555-0147", "+1 212-555-0147", "+1 212 555 0147"])
def test_number_after_a_phone_number_is_not_part_of_it(spark, number):
    docs = spark.createDataFrame([(f"{number}{end}",) for end in ("", " 24 hours", " 2024", ", 24 hours")], "text string")
    alone, *others = [r["text"] for r in pseudonymise(docs, "key").collect()]
    assert alone != number and others == [f"{alone} 24 hours", f"{alone} 2024", f"{alone}, 24 hours"]


# These keys are made up for the test.
@pytest.mark.parametrize("length", [32, 64, 65, 128, 1000])
def test_long_keys_get_pseudonyms_of_their_length(spark, length):
    keys = [("0a1b2c3d4e5f6789" * 63)[:length], ("0a1b2c3d4e5f6789" * 63)[: length - 1] + "f"]
    docs = spark.createDataFrame([(f"key={keys[0]}; again {keys[0].upper()}",), (f"key={keys[1]}; again {keys[1]}",)], "text string")
    new = [re.fullmatch(rf"key=([0-9a-f]{{{length}}}); again \1", r["text"])[1] for r in pseudonymise(docs, "key").collect()]
    assert len({*keys, *new}) == 4
    assert length <= 64 or not {new[0][i : i + 32] for i in range(0, length - 31, 64)} & {new[0][i : i + 32] for i in range(32, length - 31, 64)}


def test_pseudonyms_of_different_values_differ(spark):
    days = spark.range(0, 43_830, 7).select(F.date_add(F.lit("1920-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    new = pseudonymise(days, "key").select("text")
    assert new.distinct().count() == days.count() and new.where("try_cast(text as date) is null").count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = [None, "", "é"] + [f"text {i} " * (i % 40) for i in range(3000)] + ["the same text"] * 2000
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    got = shard_by_bytes(docs, shards=5, ranges=32).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for r in got:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)
    for s in range(5):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    assert shard_by_bytes(docs.limit(0)).collect() == []


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]  # one vector that many rows share
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0]), (5020, [None] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_by_product(table, F.col("vec_id") % 20 == 0, k=10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(got) == list(range(0, 1500, 20))
    met = 0
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        assert sorted(found) == list(range(1, 11)) and all(s == pytest.approx(scores[i]) for i, s in found.values())
        met += len({i for i, _ in found.values()} & set(best))
    assert met / (10 * len(got)) >= 0.9
    assert nearest_by_product(table.where("vec_id >= 5000"), F.lit(True)).collect() == []


PAGE = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><ul><li><a href=1>Home</a><li>About</ul></nav>
<div class="cookie-notice">We use cookies on this site to make it better for all of you.</div>
<article><h1>Head &amp; line</h1><p>First <b>bold
 part.<p>Ok.<div class="ad">Buy one of these very good things now, today and here, for less money.</div><p>Last&nbsp;words &lt;here&gt;.</article>
<section id="comments"><p>I think that this is a very good article, thanks a lot for it.</p></section><footer>&copy; us</footer></body>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "Head & line\n\nFirst bold part.\n\nOk.\n\nLast words <here>."
    assert [main_text(x) for x in (None, "", "<", "<p", "<nav>a</nav>")] == ["", "", "", "", ""]


LONG = "This paragraph tells the story that the page is about, in enough words to be taken for it. " * 3


@pytest.mark.parametrize("page", [
    f'<body><article class="post category-search"><p>{LONG}</article>',
    f'<body><article id="comment-policy"><p>{LONG}</article>',
    f'<body class="no-sidebar search"><div><p>{LONG}</div>',
    f'<body><div class="has-comments"><p>{LONG}</div><div class="comments">Nice.</div>',
    f'<body><div class="widget"><p>{LONG}</div><div class="sidebar">Read this too.</div>',
    f'<body><main class="widget"><p>{LONG}</main><div class="comments"><p>I like it a lot.</div>',
])
def test_names_do_not_hide_the_article(page):
    assert main_text(page) == LONG.strip()


@pytest.mark.parametrize("tag", [
    '<svg class="icon"/>', '<svg viewBox="0 0 1 1" />', "<select>", "<object data=x>", "<canvas>", "<noscript>",
    "<svg><title/><style/><svg/><text>no</text></svg>", "<object><object>no</object>no</object>", "<select><!-- </select> --><option>no</select>",
])
@pytest.mark.parametrize("later", ["", "<svg><text>no</text></svg><select><option>no</select><object>no</object><canvas>no</canvas><noscript>no</noscript>"])
def test_text_after_an_element_without_end_tag(tag, later):
    assert main_text(f"<article><p>{LONG}{tag}<p>{LONG}{later}</article>") == f"{LONG.strip()}\n\n{LONG.strip()}"


def test_script_without_end_tag_holds_the_rest():
    assert main_text(f"<article><p>{LONG}<script>var a = 1;<p>{LONG}") == LONG.strip()


def test_length_and_neighbours_outweigh_a_name():
    page = '<body><article><p>{0}<p>{0}<div class="notice">{1}</div><p>{0}<p>{0}</article>'
    assert main_text(page.format(LONG * 3, "Buy this now.")).count("Buy") == 0
    assert main_text(page.format(LONG * 3, "Note well. " * 200)).count("Note") == 200


def test_minimum_cut_keeps_a_weak_node_with_its_neighbours():
    assert minimum_cut([3.0, -0.5, 2.0, -4.0], [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)]) == [True, True, True, False]


# The comments are made up for the test.
@pytest.mark.parametrize("marks", ['id="comments"', 'class="kommentare"', 'class="comment-list"', 'class="comentarios"', 'class="page-comments widget"'])
def test_long_comments_are_no_article(marks):
    comments = "".join(f"<div><p>{LONG}</p></div>" for _ in range(12))
    assert main_text(f"<body><article><p>{LONG}</article><section {marks}>{comments}</section>") == LONG.strip()
    assert main_text(f"<body><div><p>{LONG}<p>{LONG}</div><section {marks}>{comments}</section>") == f"{LONG.strip()}\n\n{LONG.strip()}"


@pytest.mark.parametrize("inside", ["", "x", LONG + "<nav>x</nav>"])
def test_deep_nesting_takes_linear_time(inside):
    start = time.monotonic()
    main_text(f"<div class=ad>{inside}" * 50_000 + "</b></p>" * 50_000)
    assert time.monotonic() - start < 60


@given(st.integers(1, 7).flatmap(lambda n: st.tuples(
    st.lists(st.integers(-9, 9), min_size=n, max_size=n), st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1), st.integers(1, 6)), max_size=10)
)))
def test_minimum_cut_against_all_labellings(graph):
    odds, edges = graph

    def cost(keep):
        return sum(abs(o) for o, k in zip(odds, keep) if (o > 0) != k and o) + sum(w for a, b, w in edges if keep[a] != keep[b])

    best = min(map(cost, itertools.product((False, True), repeat=len(odds))))
    assert cost(minimum_cut([float(o) for o in odds], edges)) == best


def test_no_pages(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_pages_with_null_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", PAGE, "y")], "page_id long, url string, html string, text string")
    assert [(r["page_id"], r["url"], len(r["text"]) > 9) for r in extract_pages(pages).collect()] == [(1, None, False), (2, "u", True)]


def test_neighbour_search_memory_does_not_follow_copies_or_lists():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(40, 64)), 300, axis=0)  # made up: every vector 300 times
    space = Space(vectors[::50], float(np.linalg.norm(vectors, axis=1).max()), 30)
    lists = (np.arange(len(vectors)) // 300 == 7).astype(int)
    held = pd.DataFrame({"id": np.arange(len(vectors)), "v": list(vectors), "list": lists})
    asking = held.iloc[::40].assign(reach=np.inf, bound=np.inf)
    tracemalloc.start()
    got = search_lists(space, asking, held, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6
    assert len(got.groupby(["query_id"])) == len(asking)
    best = got.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id")["vec_id"].apply(list)
    for query in (0, 2120, 11960):
        products = (vectors * vectors[query]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(len(vectors)), -products)) if i != query][:5]
        assert best[query] == want
