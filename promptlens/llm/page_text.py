"""Main text of web pages by two passes over their blocks.

The markup is cut into blocks, and both passes label all of them. The first goes
by length, link density and share of stop words, measured by what is usual on
the page, as languages differ in it; where the page's language has no known stop
words, length and link density decide alone. Short blocks stay undecided, and the
second pass gives them the label of the nearest decided neighbours.

Elements and names speak for or against a block, but do not decide alone. In an
article, only short blocks are in doubt, and only blocks of the article are their neighbours.
Menus, footers, forms, adverts and what classes, ids and roles call so speak against their text, unless they
hold an article or all elements of that name together hold most of the page's running text: names and forms often
belong to a layout.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent words of running text, for English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Danish,
#: Polish, Czech, Romanian, Turkish, Russian, Ukrainian and Greek.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it its not of on or that the this to was were which with you "
    "aber auch auf aus das dem den der des die ein eine er es für ich im ist mit nicht sie sind und von zu "
    "au ce dans de des du elle en est et il je la le les ne pas pour que qui sur un une vous "
    "con del el los las no para por se su una y "
    "al alla anche che come da dei della delle di gli ha i il le lo ma nel nella non più sono un uno "
    "ao as com como da das do dos em foi mais mas na não nas no nos o os ou pela pelo são sua um uma "
    "bij dat de een en het hij ik maar met naar niet of om ook op te van voor was wordt ze zijn "
    "att av de den det en ett för från har inte jag med och om på som till var är af at der et fra ikke og til "
    "ale był było być co dla do i jak jest już lub na nie o od oraz po przez się są tak to tym w z za że "
    "a by byl bylo je jako jsou k která které který na pro s se si tak v ve z že "
    "au ca care cu din este la mai nu o pe pentru prin sunt și să "
    "bir bu çok da daha de gibi için ile ki olan olarak ve veya "
    "а без бы был была было были быть в во все для до его ее если и из или их к как когда мы на не но о он она они от по "
    "при с со так также то только у что это я "
    "або але був була бути від він вона вони для до з за й і із має на не по про та так у це чи що як є "
    "αν από για δεν είναι η θα και με να ο οι σε στην στη στο τα την της τη τις το του των τους ως που".split())

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr legend li main nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements whose text is never shown as text of the page.
DROPPED = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
#: Elements that seldom hold main text.
ASIDE = frozenset("aside dialog footer form menu nav".split())
#: Whole names in a class, id or role that mark such an element too.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container breadcrumb-nav comment-list comments-area cookie-banner cookie-bar cookie-consent cookie-notice "
    "footer-menu main-menu main-nav main-navigation nav-menu newsletter-signup related-posts share-buttons site-footer "
    "site-navigation social-links social-share widget-area".split())
#: Parts of longer names that do so, as in ``ad-slot`` or ``sidebar-left``.
DROPPED_PARTS = frozenset("ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
                          "navbar newsletter promo replies sidebar sponsor sponsored subscribe".split())
#: Those of them that hold what readers say, which may be longer than the text itself.
COMMENTS = frozenset("comment comments disqus replies".split())
#: Dropped only outside an article, where they head the page and not the text.
HEADERS = frozenset(["header", "masthead", "site-header"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

SHORT_CHARS, LONG_CHARS = 70, 200
MANY_STOP_WORDS, SOME_STOP_WORDS = 0.30, 0.15
MOST_LINKED = 0.2
#: Running text in a language of the list has more stop words than this.
LEAST_USUAL = 0.1
#: Letters of scripts without stop words in the list, from Armenian on, and of those that write a word in a sign or two.
_OTHER_SCRIPT = re.compile("[\u0530-\u1dff\u2c80-\ud7ff\uf900-\ufdff\ufe70-\ufeff\U00010000-\U0001efff\U00020000-\U0003ffff]")
_DENSE_SCRIPT = re.compile("[\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")


@dataclass
class Named:
    """Elements of one name that marks them as no main text, and what speaks against that."""

    comments: bool
    inside: bool  # an article
    article: bool = False  # holds one
    chars: int = 0


@dataclass
class Block:
    """The text pieces of a block, how many characters are linked, the article it is in (0: none), and the names around it."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    article: int = 0
    named: tuple[Named, ...] = ()

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    """Collects the blocks of text that the page shows."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block()]
        self.open: list[tuple[str, bool, bool, bool]] = []  # element, whether it drops, is an article, is named
        self.named: tuple[Named, ...] = ()  # those open
        self.names: dict[str, Named] = {}
        self.drops = self.articles = self.links = 0  # how many are open
        self.article = 0  # number of the latest article

    def _cut(self) -> None:
        self.links = 0  # a link that is left open ends with its block
        if self.blocks[-1].parts:
            self.blocks.append(Block())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._cut()
            if tag != "br" and self.open and self.open[-1][0] == "p":
                self._close("p")  # a paragraph ends where the next block begins
        if tag in VOID:
            return
        if tag == "body":  # ends a head that was left open
            self._close("head")
        if tag == "a":
            self.links = int(any(k == "href" for k, _ in attrs))
            return
        names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().replace("_", "-").split()}
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        drops = tag in DROPPED or hidden
        marks = {tag} & ASIDE | {n for n in names if n in DROPPED_NAMES or DROPPED_PARTS & set(n.split("-"))}
        if not self.articles:
            marks |= ({tag} | names) & HEADERS
        named = bool(marks) and not drops
        article = tag in ("article", "main") or "main" in names
        if tag in ("html", "body"):
            drops = article = named = False
        if article and not self.drops:
            self.article += not self.articles
            for around in self.named:
                around.article = True
        if drops or named or tag != "p":
            self.open.append((tag, drops, article, named))
            self.drops += drops
            self.articles += article
        if named:
            self._cut()
            # an element that holds an article speaks for itself, not for others of its name
            inside = self.articles > article
            key = " ".join([*sorted(marks), "inside"[:6 * inside]])
            around = self.names.get(key)
            if around is None or around.article:
                comments = any(COMMENTS & set(m.split("-")) for m in marks)
                around = self.names[key] = Named(comments, inside)
            around.article |= article
            self.named += (around,)

    def _close(self, tag: str) -> None:
        if any(x[0] == tag for x in self.open):
            while True:
                name, drops, article, named = self.open.pop()
                self.drops -= drops
                self.articles -= article
                if named:
                    self._cut()
                    self.named = self.named[:-1]
                if name == tag:
                    break

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._cut()
        if tag == "a":
            self.links = 0
        else:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.drops:
            block = self.blocks[-1]
            block.parts.append(data)
            block.named = self.named
            block.linked += len(data.strip()) if self.links else 0
            block.article = self.article if self.articles else 0


def _without_named(found: list[tuple[Block, str]]) -> list[tuple[Block, str]]:
    """Drop the blocks in elements named as menus, adverts and the like that hold no article and no main share of the text."""
    total, articles = 0, any(b.article for b, _ in found)
    for block, text in found:
        chars = len(text) - block.linked if block.linked <= MOST_LINKED * len(text) else 0
        total += chars
        for around in block.named:
            around.chars += chars

    def drops(x: Named) -> bool:
        most = x.chars >= SHORT_CHARS and 2 * x.chars > total and not (x.comments and total - x.chars >= LONG_CHARS)
        return not x.article and not (most and (x.inside or not articles))

    return [(b, t) for b, t in found if not any(map(drops, b.named))]


def _length(text: str) -> int:
    """Characters, with three for each Chinese, Japanese or Korean one."""
    return len(text) if text.isascii() else len(text) + 2 * len(_DENSE_SCRIPT.findall(text))


def _stop_words(text: str) -> float | None:
    """Share of stop words, or None in a script for which none are known."""
    if not text.isascii() and 2 * len(_OTHER_SCRIPT.findall(text)) > sum(map(str.isalpha, text)):
        return None
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)


def _labels(found: list[tuple[Block, str]]) -> list[bool | None]:
    """First pass: good, bad, or None for a block too short or too plain to tell."""
    labels: list[bool | None] = []
    shares: dict[int, float] = {}
    for i, (block, text) in enumerate(found):
        if block.article:
            labels.append(True if _length(text) >= SHORT_CHARS else None)
        elif block.linked > MOST_LINKED * len(text):
            labels.append(False)
        elif _length(text) < SHORT_CHARS:
            labels.append(None)
        else:
            stops = _stop_words(text)
            labels.append(True)
            if stops is not None:
                shares[i] = stops
    if not shares:
        return labels
    # what is usual is the share that half of the text, articles included, does not exceed
    known = [(stops, len(found[i][1])) for i, stops in shares.items()]
    known += [(stops, len(text)) for block, text in found
              if block.article and len(text) >= SHORT_CHARS and (stops := _stop_words(text)) is not None]
    usual, left = 0.0, sum(n for _, n in known) / 2
    for usual, n in sorted(known):
        left -= n
        if left <= 0:
            break
    if usual >= LEAST_USUAL:
        many, some = min(MANY_STOP_WORDS, 0.75 * usual), min(SOME_STOP_WORDS, usual / 2)
        for i, stops in shares.items():
            good = stops >= many or stops >= some and len(found[i][1]) >= LONG_CHARS
            labels[i] = True if good else None if stops >= some else False
    return labels


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, white space made single, joined by one space."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    found = _without_named([(b, t) for b in parser.blocks if (t := b.text())])
    labels = _labels(found)
    places: dict[int, list[int]] = {}  # decided blocks of each article, and of the page as a whole
    for i, label in enumerate(labels):
        if label is not None:
            for place in {0, found[i][0].article}:
                places.setdefault(place, []).append(i)
    keep = []
    for i, (block, text) in enumerate(found):
        label = labels[i]
        if label is None:
            decided = places.get(block.article)
            if decided:
                at = bisect(decided, i)
                label = labels[min(decided[max(at - 1, 0):at + 1], key=lambda j: (abs(i - j), not labels[j]))]
            else:
                label = bool(block.article) or not places
        if label:
            keep.append(text)
    return " ".join(keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The id, url, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty page, and one without main text, gives an empty text. A page
    whose blocks are all too short to tell keeps them all. Broken markup is read
    as browsers do: what is left open ends with its parent. Repeated rows are
    answered each; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    return (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.col(html_col).alias("html"))
            .mapInArrow(extract, "id long, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
