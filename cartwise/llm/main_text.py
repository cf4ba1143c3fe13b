"""The main text of web pages, by classifying flat blocks of text.

Kohlschuetter et al. (2010), "Boilerplate detection using shallow text
features": a page is cut into blocks at every tag that is not inline, and a decision
tree judges each block by its number of words and its link density, and by those of
its neighbours.  The tree also sees whether the block stands in an element
that holds the article or in one for menus, adverts and the like; only neighbours in the
same kind of place count.  It is trained on a small labelled table, in which a linked headline or
paragraph next to prose belongs to the article and a run of links does not.
"""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import whole_text

INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q
ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("""applet audio button canvas datalist dialog head iframe math noscript object option script select
style svg template textarea title video""".split())
ASIDE = frozenset("aside footer menu nav".split())
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
HEADERS = frozenset("banner header masthead page-header site-header".split())  # an article's own header holds its title
# Classes, ids and roles of elements that are not the article.  Only whole names count: "has-sidebar" is no sidebar.
ASIDE_NAMES = frozenset("""ad ads ad-banner ad-container ad-slot advert adverts advertisement breadcrumb breadcrumbs comment
comments comment-body comment-form comment-list comments-area complementary consent contentinfo cookie cookies
cookie-banner cookie-bar cookie-consent cookie-notice disqus disqus_thread footer gdpr login main-menu main-nav
main-navigation menu modal nav nav-bar nav-menu navbar navigation newsletter newsletter-signup notice notices pagination
popup promo promotion related related-articles related-posts replies respond search search-form share share-buttons
sharing sidebar signup site-footer site-navigation social social-links social-share sponsor sponsored subscribe toolbar
widget widget-area""".split())

# place: 1 inside an article or main element, -1 inside a menu, advert and the like, 0 elsewhere.
# Then words and share of words in links of the block, of the one before and of the one after.
BLOCK_COLUMNS = ["place", "words", "links", "words_before", "links_before", "words_after", "links_after"]
LABELLED_BLOCKS = [
    # place, words, links, before: words, links, after: words, links, main text
    (-1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 2, 1.0, 0, 0.0, 2, 1.0, 0), (-1, 8, 0.0, 1, 1.0, 9, 0.0, 0),
    (-1, 12, 0.0, 40, 0.0, 0, 0.0, 0), (-1, 60, 0.0, 55, 0.1, 70, 0.0, 0), (-1, 30, 0.2, 4, 0.0, 25, 0.0, 0),
    (-1, 150, 0.0, 20, 0.0, 90, 0.0, 0), (-1, 5, 0.0, 80, 0.0, 30, 0.0, 0), (-1, 3, 0.0, 3, 0.0, 3, 0.0, 0),
    (1, 7, 0.0, 8, 0.0, 60, 0.0, 1), (1, 1, 0.0, 90, 0.0, 45, 0.0, 1), (1, 2, 0.0, 3, 0.0, 1, 0.0, 1),
    (1, 80, 0.0, 7, 0.0, 120, 0.0, 1), (1, 45, 0.1, 60, 0.0, 30, 0.3, 1), (1, 300, 0.0, 1, 0.0, 8, 0.0, 1),
    (1, 12, 0.4, 50, 0.0, 40, 0.0, 1), (1, 25, 0.0, 30, 0.0, 12, 0.2, 1), (1, 4, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 60, 0.0, 30, 0.0, 1, 1.0, 1), (1, 7, 0.0, 1, 1.0, 60, 0.0, 1), (1, 3, 0.0, 40, 0.0, 2, 1.0, 1),
    (1, 1, 0.0, 1, 1.0, 1, 1.0, 1), (1, 5, 0.0, 2, 1.0, 3, 1.0, 1), (1, 150, 0.0, 3, 1.0, 4, 1.0, 1),
    # Links in an article: runs of them are no main text, single ones are.
    (1, 3, 1.0, 4, 1.0, 5, 1.0, 0), (1, 6, 1.0, 5, 1.0, 3, 1.0, 0), (1, 4, 1.0, 40, 0.0, 6, 1.0, 0),
    (1, 7, 1.0, 60, 0.0, 5, 1.0, 0), (1, 12, 1.0, 9, 1.0, 11, 1.0, 0), (1, 5, 1.0, 4, 1.0, 0, 0.0, 0),
    (1, 6, 1.0, 8, 1.0, 50, 0.0, 0), (1, 11, 0.9, 7, 1.0, 0, 0.0, 0), (1, 8, 1.0, 0, 0.0, 6, 1.0, 0),
    (1, 1, 1.0, 1, 1.0, 2, 1.0, 0), (1, 1, 1.0, 50, 0.0, 1, 1.0, 0), (1, 20, 1.0, 15, 1.0, 18, 1.0, 0),
    (1, 30, 1.0, 60, 0.0, 25, 1.0, 0), (0, 1, 0.0, 1, 1.0, 1, 1.0, 0), (0, 20, 1.0, 18, 1.0, 16, 1.0, 0),
    (1, 8, 1.0, 0, 0.0, 60, 0.0, 1), (1, 5, 1.0, 0, 0.0, 4, 0.0, 1), (1, 3, 1.0, 45, 0.0, 70, 0.0, 1),
    (1, 40, 1.0, 60, 0.0, 50, 0.0, 1), (1, 25, 1.0, 30, 0.0, 0, 0.0, 1), (1, 12, 0.8, 6, 0.0, 35, 0.1, 1),
    (1, 6, 1.0, 80, 0.1, 0, 0.0, 1), (1, 90, 0.9, 5, 0.0, 8, 0.0, 1), (1, 10, 1.0, 0, 0.0, 0, 0.0, 1),
    (0, 2, 1.0, 1, 1.0, 3, 1.0, 0), (0, 5, 1.0, 30, 0.0, 4, 1.0, 0), (0, 4, 0.0, 2, 1.0, 3, 1.0, 0),
    (0, 3, 0.0, 0, 0.0, 4, 1.0, 0), (0, 6, 0.0, 5, 1.0, 0, 0.0, 0), (0, 9, 0.8, 12, 0.9, 7, 1.0, 0),
    (0, 45, 0.0, 30, 0.0, 2, 1.0, 1), (0, 70, 0.0, 1, 1.0, 1, 1.0, 1), (0, 5, 0.0, 40, 0.0, 1, 1.0, 0),
    (0, 60, 0.0, 6, 0.0, 80, 0.0, 1), (0, 25, 0.0, 90, 0.0, 5, 0.0, 1), (0, 120, 0.1, 3, 1.0, 40, 0.0, 1),
    (0, 35, 0.2, 2, 1.0, 60, 0.0, 1), (0, 18, 0.0, 40, 0.0, 35, 0.0, 1), (0, 200, 0.0, 0, 0.0, 0, 0.0, 1),
    # Titles, subheadings and short paragraphs: next to long text.
    (0, 6, 0.0, 1, 1.0, 50, 0.0, 1), (0, 3, 0.0, 2, 1.0, 30, 0.0, 1), (0, 8, 0.0, 3, 1.0, 90, 0.0, 1),
    (0, 4, 0.0, 0, 0.0, 60, 0.0, 1), (0, 3, 0.0, 4, 0.0, 55, 0.0, 1), (0, 5, 0.0, 7, 0.0, 40, 0.0, 1),
    (0, 3, 0.0, 60, 0.0, 45, 0.0, 1), (0, 1, 0.0, 80, 0.0, 70, 0.0, 1), (0, 6, 0.0, 35, 0.0, 120, 0.1, 1),
    (0, 4, 0.0, 50, 0.0, 3, 0.0, 1), (0, 2, 0.0, 45, 0.0, 6, 0.0, 1), (0, 5, 0.0, 25, 0.0, 0, 0.0, 1),
    # Labels and buttons: before links, or among other short blocks.
    (0, 3, 0.0, 70, 0.0, 3, 1.0, 0), (0, 2, 0.0, 90, 0.0, 2, 1.0, 0), (0, 6, 0.0, 30, 0.0, 4, 1.0, 0),
    (0, 8, 0.0, 50, 0.0, 5, 1.0, 0), (0, 5, 0.0, 1, 1.0, 2, 1.0, 0), (0, 4, 0.0, 2, 1.0, 3, 0.0, 0),
    (0, 3, 0.0, 5, 0.0, 4, 0.0, 0), (0, 2, 0.0, 3, 0.0, 0, 0.0, 0), (0, 6, 0.0, 4, 0.0, 6, 0.0, 0),
    (0, 2, 1.0, 1, 1.0, 3, 0.0, 0), (0, 3, 1.0, 2, 1.0, 0, 0.0, 0), (0, 2, 1.0, 3, 1.0, 8, 0.0, 0),
    (0, 1, 1.0, 3, 0.0, 2, 1.0, 0), (0, 5, 1.0, 4, 1.0, 0, 0.0, 0), (0, 9, 1.0, 6, 1.0, 5, 0.0, 0),
    (0, 3, 1.0, 60, 0.0, 50, 0.0, 0), (0, 6, 1.0, 45, 0.0, 70, 0.0, 0), (0, 4, 1.0, 2, 1.0, 80, 0.0, 0),
]
# Whatever stands beside them: unlinked blocks in an article are main text, blocks in menus, adverts and the like are none.
LABELLED_BLOCKS += [(1, *row[1:-1], 1) for row in LABELLED_BLOCKS if row[0] == 0 and row[2] <= 0.5]
LABELLED_BLOCKS += [(-1, *row[1:-1], 0) for row in LABELLED_BLOCKS if row[0] >= 0]


def train_tree(spark: SparkSession, labelled=LABELLED_BLOCKS) -> tuple:
    """A decision tree as nested tuples: (column, threshold, at most, above), or 1 for main text and 0 for other."""
    rows = spark.createDataFrame([(float(r[-1]), [float(x) for x in r[:-1]]) for r in labelled],
                                 "label DOUBLE, features ARRAY<DOUBLE>")
    # Many bins, so that thresholds lie between neighbouring values.
    model = DecisionTreeClassifier(maxDepth=12, maxBins=256, seed=42).fit(
        rows.select("label", array_to_vector("features").alias("features")))

    def read(node):
        if node.numDescendants() == 0:
            return int(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._java_obj.rootNode())


class Blocks(HTMLParser):
    """Cuts a page into blocks: (text, place, words, words in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.parts, self.linked = [], [], 0
        # Open elements as (tag, place, apart), and for each tag the positions of its open elements, so
        # that pages with very many unclosed tags take no longer than others.
        self.open, self.positions = [], defaultdict(list)

    def place(self) -> int | None:
        return self.open[-1][1] if self.open else 0

    def apart(self) -> bool:
        """Whether no article may begin here: more than names and forms sets this place apart.

        Inside an article, what a name sets apart (comments, say) may be built of articles itself.
        """
        return bool(self.open) and self.open[-1][2]

    def close_from(self, i: int) -> None:
        while len(self.open) > i:
            self.positions[self.open.pop()[0]].pop()

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((" ".join(words), self.place(), len(words), min(self.linked, len(words))))
        self.parts, self.linked = [], 0

    def close_open(self, tag: str, until: frozenset) -> None:
        """End the innermost open ``tag``, unless an element of ``until`` stands between."""
        last = {t: self.positions[t][-1] for t in {tag, *until} if self.positions.get(t)}
        if tag in last and last[tag] == max(last.values()):
            self.close_from(last[tag])

    def end_head(self) -> None:
        """End an open head, whose end tag may be left out, where something that cannot stand in it begins."""
        if self.open and self.open[-1][0] == "head":
            self.close_from(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self.close_open("head", frozenset())
        elif tag not in HEAD_PARTS:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            self.close_open("p", frozenset(["article", "aside", "div", "li", "main", "section", "td"]))
            if tag in ("li", "dd", "dt", "td", "tr", "option"):
                self.close_open(tag, frozenset(["ul", "ol", "dl", "table", "select"]))
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        place = self.place()
        names = {w for k, v in attrs if v and k in ("class", "id", "role") for w in v.lower().split()}
        named = bool(names & ASIDE_NAMES) and tag not in ("html", "body", "main")
        if place is None or tag in HIDDEN:
            place = None
        elif tag in ASIDE:
            place = -1
        elif tag in ("article", "main") and not named and (place == 0 or not self.apart()):
            place = 1
        elif named or place == 0 and (tag == "header" or names & HEADERS):
            place = -1
        elif place == 1 and tag == "form":  # a sign-up in an article, but it may also span all of main
            place = -1 if self.positions.get("article") else 0
        apart = self.apart() or place == -1 and (tag in ASIDE or tag == "header" or self.place() == 1)
        self.positions[tag].append(len(self.open))
        self.open.append((tag, place, apart))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_open(tag, frozenset() if tag not in INLINE else frozenset(["p", "div", "li", "td"]))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if self.place() is not None:
            self.parts.append(data)
            if self.positions.get("a"):
                self.linked += len(data.split())


def page_blocks(html: str) -> list[tuple]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def main_text(html: str, tree: tuple) -> str:
    """The blocks that ``tree`` takes for main text, one per line."""
    blocks = page_blocks(html)
    outside, kept = ("", None, 0, 0), []
    for before, (text, place, words, linked), after in zip([outside, *blocks], blocks, [*blocks[1:], outside]):
        beside = [(b[2], b[3] / b[2]) if b[1] == place else (0, 0.0) for b in (before, after)]
        features, node = (place, words, linked / words, *beside[0], *beside[1]), tree
        while isinstance(node, tuple):
            column, threshold, at_most, above = node
            node = at_most if features[column] <= threshold else above
        if node:
            kept.append(text)
    return "\n".join(kept)


def extracted(html: Column, tree: tuple) -> Column:
    """The main text of each page; empty for a null or empty page and for one without main text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: main_text(html, tree))

    return extract(whole_text(html))
