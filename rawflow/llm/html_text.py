"""The main text of web pages, by the ratio of text to tag paths.

Every piece of text hangs on a path of tags from the root.  Paths that carry articles hold much
text and punctuation for each time they occur; paths of menus and notices hold little.  The text
and punctuation per path are smoothed over the page's pieces in order, so a headline takes part in
the paragraphs below it, then multiplied.  The scores choose the container of the content: the
marked article or, on pages without one, the element around all blocks of the best path.  Every block
in it is content, however short; outside it the blocks of paths above a threshold are.

Parts that name themselves as something else than content (menus, forms, comments, adverts, by tag,
role, class or id) are left out before, unless they hold the article or, on pages that mark none,
most of the text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rawflow.llm.texts import text_udf

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                    "label mark meter q rp rt ruby s samp small span strike strong sub sup time tt "
                    "u var wbr".split())
_NEVER = frozenset("head title script style noscript template svg math iframe object canvas audio "
                   "video button select textarea".split())
_ASIDE = frozenset("nav footer aside form dialog menu".split())
# Words of classes, ids and roles of parts that aren't content.  Only whole names count:
# "cookie-notice" and "comment-list" do, "has-sidebar" and "entry-header" say something else.
_OTHER = frozenset(
    "ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion banner nav "
    "navbar navigation menu breadcrumb breadcrumbs sidebar side footer masthead header comment comments "
    "replies disqus cookie cookies consent notice alert popup modal newsletter subscribe signup login "
    "search share sharing social related recommended widget contentinfo complementary skip".split())
_PLACE = frozenset("site area list box bar block left right top bottom links buttons".split())
_CONTENT = frozenset(("article", "main", "body", "html"))
_GUESTS = {"comment", "comments", "ad", "ads", "advert", "adverts", "advertisement"}
_WHETHER = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled"}
# an opening tag of the first kind ends an open tag of the second
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
         "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
_SPACE = re.compile(r"\s+")


def _names_other(names: str) -> bool:
    """Whether one of the names consists of words for parts that aren't content, or holds one for
    comments or adverts, other than to say whether there are any."""
    words = [set(re.split("[_-]+", name)) for name in names.lower().split()]
    return any(name & _OTHER and name <= _OTHER | _PLACE or name & _GUESTS and not name & _WHETHER
               for name in words)


class _Pieces(HTMLParser):
    """Collects (path, text, element) for each block of shown text.

    Elements are numbered as they open, after their parents; paths are numbered too, so that deeply
    nested pages need no more than one step for each tag.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # tag, whether it or one above is hidden, whether one is an article, element, path
        self.open: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]
        self.held: Counter[str] = Counter()  # open elements by tag
        self.found: list[tuple[int, str, int]] = []
        self.parent = [0]
        self.paths: dict[tuple[int, str], int] = {}
        self.marked = [False]  # whether a path leads through an article
        self.aside: set[int] = set()  # elements that say they aren't content
        self.holders = {0}  # elements around the article
        self.text: list[str] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Declarations of unknown kinds are skipped like comments, as browsers do."""
        return self.parse_bogus_comment(i, 0)

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.found.append((self.open[-1][4], text, self.open[-1][3]))
        self.text = []

    def end(self, i: int) -> None:
        """Close the open element at place `i` and all inside it."""
        self.held.subtract(tag for tag, *_ in self.open[i:])
        del self.open[i:]

    def path(self, above: int, tag: str) -> int:
        if tag in _INLINE:
            return above
        number = self.paths.setdefault((above, tag), len(self.marked))
        if number == len(self.marked):
            self.marked.append(self.marked[above] or tag in ("article", "main"))
        return number

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        if tag not in _INLINE:
            self.flush()
            ends = _ENDS.get(tag, ())
            # a block ends an open paragraph; list items and cells end their like
            for i in range(len(self.open) - 1, 0, -1):
                name = self.open[i][0]
                if name == "p" or name in ends:
                    self.end(i)
                    break
                if name not in _INLINE:
                    break
        _, hidden, inside, above, path = self.open[-1]
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        number = len(self.parent)
        self.parent.append(above)
        if (tag in _ASIDE or (tag == "header" and not inside)
                or (tag not in _CONTENT and _names_other(named))):
            self.aside.add(number)
        # an article inside another is a comment or a teaser
        if tag == "main" or (tag == "article" and not inside):
            while above not in self.holders:
                self.holders.add(above)
                above = self.parent[above]
        self.open.append((tag, hidden or tag in _NEVER, inside or tag == "article", number,
                          self.path(path, tag)))
        self.held[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag):
        if not self.held[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag not in _INLINE:
                    self.flush()
                self.end(i)
                return
            if tag in _INLINE and self.open[i][0] not in _INLINE:
                return  # a stray end inside another block

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.text.append(data)

    def below(self, roots: set[int]) -> list[bool]:
        """For each element, whether it is one of `roots` or inside one."""
        under = [0 in roots]
        for number in range(1, len(self.parent)):
            under.append(under[self.parent[number]] or number in roots)
        return under

    def around(self, elements: list[int]) -> int:
        """The innermost element that holds all the given ones."""
        common = elements[0]
        for number in set(elements):
            # parents have smaller numbers, so the larger of two can't hold the other
            while common != number:
                if common > number:
                    common = self.parent[common]
                else:
                    number = self.parent[number]
        return common

    def content(self) -> list[tuple[int, str, int]]:
        """The blocks outside the parts that aren't content."""
        size = [0] * len(self.parent)
        for _, text, number in self.found:
            size[number] += len(text)
        for number in range(len(size) - 1, 0, -1):
            size[self.parent[number]] += size[number]
        most = float("inf") if any(self.marked[path] for path, *_ in self.found) else size[0] / 2
        left_out = self.below({n for n in self.aside - self.holders if size[n] <= most})
        return [piece for piece in self.found if not left_out[piece[2]]]


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value with half its neighbours' weight on either side."""
    padded = np.pad(values, 1, mode="edge")
    return padded[:-2] / 4 + padded[1:-1] / 2 + padded[2:] / 4


def extract(html: str, threshold: float = 0.05) -> str:
    """The content blocks of a page, one a line."""
    page = _Pieces()
    page.feed(html)
    page.close()
    page.flush()
    found = page.content()
    if not found:
        return ""
    lengths, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, _ in found:
        count[path] += 1
        lengths[path] += len(text)
        marks[path] += 1 + len(_PUNCTUATION.findall(text))
    paths = [path for path, *_ in found]
    fused = (_smooth(np.array([lengths[p] / count[p] for p in paths]))
             * _smooth(np.array([marks[p] / count[p] for p in paths]))) ** 0.5
    # a path counts as a whole
    mean: dict[int, float] = defaultdict(float)
    for path, score in zip(paths, fused):
        mean[path] += score / count[path]
    best = max(mean, key=mean.get)
    marked = any(page.marked[path] for path in paths)
    if not marked:
        around = page.around([page.parent[number] for path, _, number in found if path == best])
        inside = page.below({around})
    least = mean[best] * (1 if marked else threshold)
    return "\n".join(text for path, text, number in found
                     if (page.marked[path] if marked else inside[number]) or mean[path] >= least)


def main_text(html: Column | str, threshold: float = 0.05) -> Column:
    """The main text of each whole page: blocks in page order, joined by newlines, with character
    references decoded and white space inside a block made one space.  Null gives an empty text."""
    return text_udf(lambda pages: pa.array(
        (extract(page.as_py() or "", threshold) for page in pages), pa.string()), "string")(html)
