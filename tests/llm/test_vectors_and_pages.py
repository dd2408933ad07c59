"""Vector search against all pairs; page text and archives over small made-up pages."""

import base64
import gzip
import hashlib
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptlens.llm import nearest_vectors as nearest_module
from promptlens.llm import vector_duplicates
from promptlens.llm.components import connected_components
from promptlens.llm.nearest_vectors import nearest_vectors
from promptlens.llm.page_text import main_text, extract_main_text
from promptlens.llm.vector_duplicates import similar_vector_groups
from promptlens.llm.warc import inflated, read_archives, records, write_archives


def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, [float(x) for x in centres[i % 40] + rng.normal(size=16) * (0.08 if i % 3 else 1)], i % 2, "x") for i in range(300)]
    rows += [(300, None, 1, "x"), (301, [0.0] * 16, 1, "x"), (302, [float("nan")] * 16, 1, "x"), (303, [None] + [1.0] * 15, 1, "x"),
             (304, rows[0][1], 0, "x"), (305, rows[0][1], None, "x"), (306, [], 1, "x"), (307, [1.0, 2.0], 1, "x")]
    return rows


def cosines(rows):
    known = {i: np.array(v) / np.linalg.norm(v) for i, v, *_ in rows if i < 300 or i in (304, 305)}
    return {(i, j): float(known[i] @ known[j]) for i in known for j in known if i != j}


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, slab string").repartition(3)


def test_similar_vectors_match_all_pairs(spark):
    rows = vectors()
    label = {r[0]: r[2] for r in rows}
    links = {p for p, c in cosines(rows).items() if c >= 0.98 and label[p[0]] == label[p[1]] is not None}
    assert len(links) > 100
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vector_groups(frame(spark, rows)).collect()}
    assert got == {i: (sum(a == i for a, _ in links), g, g == i) for i, g in group.items()}
    assert similar_vector_groups(frame(spark, [])).collect() == []


def test_repeated_rows_and_equal_vectors(spark):
    rows = [(1, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [1.0, -0.0], 1, "x"), (3, [1.0, 0.1], 1, "x"),
            (4, [0.0, 1.0], 1, "x"), (5, [1.0, 0.0], 2, "x")]
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in similar_vector_groups(frame(spark, rows)).collect())
    assert got == [(1, 2, 1, True)] * 2 + [(2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True), (5, 0, 5, True)]


def test_links_across_tiles(spark, monkeypatch):
    """One label with thousands of near copies, cut into many tiles."""
    monkeypatch.setattr(vector_duplicates, "TILE_VALUES", 2048)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 8))
    rows = [(i, [float(x) for x in centres[int(i ** 0.5) % 30] + rng.normal(size=8) * 0.15], 0, "x") for i in range(1500)]
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    want = (units @ units.T >= 0.98).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in similar_vector_groups(frame(spark, rows)).collect()}
    assert got == dict(enumerate(want.tolist())) and want.max() > 5


def test_nearest_vectors_match_all_pairs(spark):
    rows = vectors()
    want = {}
    for (i, j), c in cosines(rows).items():
        if i % 19 == 0:
            want.setdefault(i, []).append((-round(c, 12), j))
    got = {}
    for r in nearest_vectors(frame(spark, rows), F.col("vec_id") % 19 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (-round(r.score, 12), r.vec_id)
    assert {i: [v[k] for k in range(1, 6)] for i, v in got.items()} == {i: sorted(v)[:5] for i, v in want.items()}
    assert nearest_vectors(frame(spark, []), F.lit(True)).collect() == []


def test_nearest_of_repeated_rows_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest_module, "BLOCK_VALUES", 1000)
    rows = [r for r in vectors() if r[0] < 300]
    search = lambda r: sorted(map(tuple, nearest_vectors(frame(spark, r), F.col("vec_id") % 7 == 0, k=3).collect()))
    once = search(rows)
    twice = search(rows + rows[:150])
    assert [r[:3] for r in twice] == [r[:3] for r in once] and len(once) == 3 * 43
    same = [(i, [1.0, 2.0], 0, "x") for i in range(60)]  # ties go to the smallest ids
    assert [r[2] for r in search(same) if r[0] in (0, 14)] == [1, 2, 3, 0, 1, 2]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></ul></nav><div class="ad">Buy now.</div>
<article><h1>A title &amp; more</h1><p><b>First\n  part<br>goes on.<p>x&lt;y</p><div id="comments"><p>Nice!</p></div></article>
<aside>Else</aside><form>Name <input></form><footer>&copy; me</footer></body></html>"""


def test_main_text_of_an_article():
    assert main_text(PAGE) == "A title & more First part goes on. x<y"
    assert [main_text(x) for x in (None, "", "<p>", "<nav>a</nav>")] == ["", "", "", ""]


def test_main_text_without_an_article():
    long = "This is the text of the page and it has all that you are looking for in it. " * 4
    page = (f"<div><a href=1>One</a> | <a href=2>Two</a></div><div>{long}</div><div>Short one.</div><div>{long}</div>"
            f"<div><a href=3>Three</a></div><div>Imprint</div>")
    assert main_text(page) == " ".join(f"{long} Short one. {long}".split())


def test_layout_names_do_not_drop_the_main_text():
    long = " ".join(["This is the text of the page and it has all that you are looking for in it."] * 4)
    for name in ("content-sidebar-wrap", "has-sidebar", "elementor-widget", "sidebar"):
        assert main_text(f'<div class="{name}"><article><p>{long}</p></article></div><div class="ad">Buy it.</div>') == long
        assert main_text(f'<div class="{name}"><p>{long}</p></div><div class="ad">Buy it now.</div>') == long
    assert main_text(f'<article><p>{long}</p><div id="comments"><p>{long * 3}</p></div></article>') == long


def test_main_text_in_other_languages():
    texts = [
        "Вчера вечером жители города собрались на площади, чтобы обсудить новый план застройки старого района у реки.",
        "Wczoraj wieczorem mieszkańcy miasta zebrali się na rynku, aby omówić nowy plan zabudowy starej dzielnicy nad rzeką.",
        "昨天晚上,城市的居民聚集在广场上,讨论河边老城区的新建设计划,许多人对这个计划表示担忧。",
        "Tegnap este a város lakói összegyűltek a főtéren, hogy megvitassák a folyóparti óváros új beépítési tervét.",
        "اجتمع سكان المدينة مساء أمس في الساحة لمناقشة الخطة الجديدة لبناء الحي القديم بالقرب من النهر الكبير"]
    for text in texts:
        page = f'<div><a href="/">Home</a></div><div>{text}</div><div>{text} {text} {text}</div><div><a href="/b">B</a></div>'
        assert main_text(page) == " ".join([text] * 4)
    english = "This is the text of the page and it has all that you are looking for in it. " * 4
    tags = "Garden tools, summer shoes, winter coats, kitchen knives, running socks, office chairs, desk lamps"
    assert main_text(f"<article>{english}</article><div>{tags}</div>") == english.strip()


LONG = " ".join(["This is the text of the page and it has all that you are looking for in it."] * 4)


@pytest.mark.parametrize("page", [
    f"<form id=aspnet><div><a href=/>Home</a></div><article><h1>Head</h1><p>{LONG}</p></article></form>",
    f"<form action=/><div><h1>Head</h1></div><p>{LONG}</p></form>",
    f'<a name="top"><h1>Head</h1><p>{LONG}</p>',
    f'<nav><a href=/>Home</a><article><h1>Head</h1><p>{LONG}</p></article>',
    *[f'<article><h1>Head</h1><p>{LONG}</p><div class="{name}"><p>I do not think that this is right, but it is what I have read on the page.</p></div></article>'
      for name in ("comments-section", "comment-thread", "user-comments", "sidebar-left", "ad-slot", "ad-wrapper")],
    f'<div class="content-sidebar-wrap"><article><h1>Head</h1><p>{LONG}</p></article><div class="sidebar-left">{LONG[:90]}</div></div>',
])
def test_elements_and_names_are_evidence(page):
    """Made-up pages: layouts around an article, and what is not part of it inside."""
    assert main_text(page) == f"Head {LONG}"


def test_text_in_many_elements_of_a_layout_name_stays():
    page = "".join(f'<div class="promo-widget"><p>{LONG}</p></div>' for _ in range(4))
    assert main_text(page) == " ".join([LONG] * 4)


def test_a_very_long_page():
    assert main_text(f"<article>{f'<p>{LONG}</p>' * 20_000}</article>").count("This is") == 80_000


def test_pages_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.url or "", r.n_chars) for r in extract_main_text(pages).collect())
    assert got == [(1, "u", 38), (2, "", 0), (2, "", 0)]


def test_archives_come_back_record_by_record(spark, tmp_path):
    html = ["<p>one</p>", "", None, "<p>one</p>", "two\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "\U0001f642" * 50_000]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/ {i}\r\n", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, archive string").repartition(3)
    for least, revisits in ((0, {0: 5, 3: 5, 1: 2}), (1, {0: 5, 3: 5}), (11, {})):
        folder = str(tmp_path / f"warc{least}")
        index = write_archives(pages, folder, least)
        rows = {r.page_id: r for r in read_archives(index, folder).collect()}
        for i, h in enumerate(html):
            payload = (h or "").encode()
            assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert (rows[i].record_type, rows[i].refers_to) == (("revisit", revisits[i]) if i in revisits else ("response", None))
        for r in rows.values():  # every record is a gzip file by itself
            with open(os.path.join(folder, r.archive), "rb") as f:
                f.seek(r.offset)
                assert gzip.decompress(f.read(r.length)).startswith(b"WARC/1.1\r\n")


def test_archives_hold_every_payload_of_a_repeated_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "copy"), (1, "u", "own"), (2, "v", "copy")],
                                  "page_id long, url string, html string").coalesce(1)
    folder = str(tmp_path / "warc")
    rows = read_archives(write_archives(pages, folder), folder).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows) == [
        (1, 3, "response", None), (1, 4, "revisit", 2), (2, 4, "response", None)]


def test_empty_table_gives_no_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path / "none")), str(tmp_path / "none")).collect() == []


def test_records_of_streams_with_several_members():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    stream = io.BytesIO(gzip.compress(record * 2) + gzip.compress(record))
    assert [block for _, block in records(inflated(stream))] == [b"abc"] * 3
