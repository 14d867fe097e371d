"""The visible text of web pages, laid out like a browser would.

A page is read tag by tag into a stack of open elements. Missing end tags are
implied, hidden elements are skipped, blocks stand on lines of their own, list
items get their markers and table cells are aligned in columns. Formulas, the
text of drawings, the content of text fields and chosen options are text, too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.texts import map_columns

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style template noscript title iframe object canvas audio video datalist".split())
# What drawings and formulas hold without showing it in its place.
_UNDRAWN = frozenset("defs desc metadata symbol clippath mask marker pattern annotation annotation-xml".split())
_APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
_BLOCK = _APART | frozenset("html body div section article aside header footer nav main address form fieldset li dt dd tr td th caption hr figcaption details summary text".split())
_IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes script style template head html".split())
# No opening tag ends an element outside of these.
_SCOPES = frozenset("template object applet marquee button svg math select".split())
_ITEM_SCOPES = _BLOCK - frozenset("address div p".split())
# An opening tag ends these open elements, as far as the given outer one.
_ENDS = {
    "li": ({"li"}, _ITEM_SCOPES - {"li"}), "dt": ({"dt", "dd"}, _ITEM_SCOPES - {"dt", "dd"}), "dd": ({"dt", "dd"}, _ITEM_SCOPES - {"dt", "dd"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"td", "th", "tr"}, {"table"}),
    "tbody": ({"td", "th", "tr", "thead", "tbody", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}),
    "tfoot": ({"td", "th", "tr", "thead", "tbody"}, {"table"}), "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "select": ({"select"}, set()), "input": ({"select"}, set()), "textarea": ({"select"}, set()),
}
_OWN_TEXT = frozenset(("li", "td", "th", "tr", "table", "textarea", "select", "option"))
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")
# Marks inside collected text: a line break, a blank line and a blank that stays.
_LINE, _GAP, _KEEP = "\x01", "\x02", "\x03"
_MARKS = re.compile("[\x01-\x03]")
_BREAKS = re.compile(f"[ {_LINE}{_GAP}]*[{_LINE}{_GAP}][ {_LINE}{_GAP}]*")


def _settle(parts: list[str]) -> str:
    """Collected text with single blanks, line breaks and blank lines."""
    text = re.sub(" +", " ", "".join(parts))
    return _BREAKS.sub(lambda m: "\n\n" if _GAP in m[0] else "\n", text).strip(" \n")


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.texts: list[list] = [[]]  # of the page and of each open element in _OWN_TEXT
        self.counts: list[int | None] = []  # next number of each open list
        self.chosen: list[list] = []  # of each open select: whether it lists all options, which one is chosen, their texts
        self.unseen = 0  # open elements from the outermost hidden one on
        self.pre = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1] == "textarea":  # markup in a text field is text
            self.handle_data(self.get_starttag_text() or "")
            return
        if tag not in _IN_HEAD:
            self._end_head()
        if tag == "body" and self.unseen:
            while "head" in self.open:  # with an element in it that was never closed
                self._close()
        ended, within = _ENDS.get(tag, ({"p"}, {"td", "th", "li", "table"}) if tag in _BLOCK else ((), ()))
        if ended:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k] in within or self.open[k] in _SCOPES - ended:
                    break
                if self.open[k] in ended:
                    while len(self.open) > k:
                        self._close()
        if self.unseen:
            if tag not in _VOID:
                self.open.append(tag)
                self.unseen += 1
            return
        own = dict(attrs)
        if tag == "br":
            self.texts[-1].append(_LINE)
        elif tag in _BLOCK:
            self.texts[-1].append(_GAP if tag in _APART else _LINE)
        if tag in _VOID:
            if tag == "img" and own.get("alt"):
                self.texts[-1].append(f" {_MARKS.sub('', own['alt'])} ")
            return
        self.open.append(tag)
        hidden = "hidden" in own or _HIDDEN_STYLE.search(own.get("style") or "")
        if tag == "option" and self.chosen and not self.chosen[-1][0]:
            hidden = False  # a closed list shows its chosen option in any case
        if hidden or tag in _UNSEEN or (tag in _UNDRAWN and ("svg" in self.open or "math" in self.open)):
            self.unseen = 1
            return
        if tag in _OWN_TEXT:
            self.texts.append([])
        self.pre += tag in ("pre", "textarea")
        if tag == "select":
            self.chosen.append(["multiple" in own or (own.get("size") or "1").strip() not in ("0", "1"), None, []])
        elif tag == "option" and self.chosen:
            of = self.chosen[-1]
            if "selected" in own or (of[1] is None and "disabled" not in own):
                of[1] = len(of[2])
            of[2].append("")
        if tag in ("ul", "ol"):
            start = own.get("start") or "1"
            self.counts.append((int(start) if start.isascii() and start.isdigit() and len(start) < 10 else 1) if tag == "ol" else None)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        foreign = next((x for x in reversed([*self.open, tag]) if x in ("svg", "math", "foreignobject")), "foreignobject") != "foreignobject"
        field = self.open[-1:] == ["textarea"]
        self.handle_starttag(tag, attrs)
        if foreign and not field and tag not in _VOID:  # elsewhere the slash means nothing
            self._close()

    def handle_endtag(self, tag: str) -> None:
        if self.open and self.open[-1] == "textarea" != tag:
            self.handle_data(f"</{tag}>")
        elif tag == "p" and "p" not in self.open:
            self.texts[-1].append(_GAP)
        elif tag in self.open:
            while self.open[-1] != tag:
                self._close()
            self._close()

    def _end_head(self) -> None:
        """What may not stand in a head ends it."""
        if self.open and self.open[-1] == "head":
            self._close()

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self.unseen:
            return
        data = _MARKS.sub("", data)
        if self.pre:
            data = data.replace("\r\n", "\n").replace("\t", "    ").replace(" ", _KEEP).replace("\n", _LINE)
        self.texts[-1].append(_BLANKS.sub(" ", data))

    def _close(self) -> None:
        tag = self.open.pop()
        if self.unseen:
            self.unseen -= 1
            return
        self.pre -= tag in ("pre", "textarea")
        if tag in ("ul", "ol"):
            self.counts.pop()
        if tag in _OWN_TEXT:
            own = self.texts.pop()
            self.texts[-1].extend(getattr(self, f"_{tag}")(own))
        if tag in _BLOCK and tag not in ("td", "th", "tr"):
            self.texts[-1].append(_GAP if tag in _APART else _LINE)

    def _li(self, own: list) -> list[str]:
        number = self.counts[-1] if self.counts else None
        if number is not None:
            self.counts[-1] += 1
        marker = "- " if number is None else f"{number}. "
        indent = _KEEP * len(marker)
        lines = [x for x in _settle(self._plain(own)).split("\n") if x]
        return [marker.replace(" ", _KEEP) + f"{_LINE}{indent}".join(x.replace(" ", _KEEP) for x in lines)] if lines else []

    def _textarea(self, own: list) -> list[str]:
        return [" ", "".join(own).removeprefix(_LINE), " "]

    def _option(self, own: list) -> list[str]:
        text = " ".join(_settle(self._plain(own)).replace(_KEEP, " ").split())
        if not self.chosen:
            return [text]
        self.chosen[-1][2][-1] = text
        return []

    def _select(self, own: list) -> list[str]:
        """All options of an open list on lines of their own, the chosen one of a closed list."""
        every, chosen, options = self.chosen.pop()
        if every:
            return [_LINE, _LINE.join(options), _LINE]
        return [] if chosen is None else [f" {options[chosen]} "]

    def _td(self, own: list) -> list:
        return [(" ".join(_settle(self._plain(own)).replace(_KEEP, " ").split()),)]

    _th = _td

    def _tr(self, own: list) -> list:
        cells = [x[0] for x in own if isinstance(x, tuple)]
        loose = _settle([x for x in own if isinstance(x, str)])
        return [[*cells, *([loose] if loose else [])]]

    def _table(self, own: list) -> list[str]:
        rows = [x for x in own if isinstance(x, list) and any(x)]
        widths = [max((len(r[k]) for r in rows if k < len(r)), default=0) for k in range(max(map(len, rows), default=0))]
        around = _settle(self._plain([x for x in own if not isinstance(x, list)]))
        lines = [(_KEEP * 2).join(c.replace(" ", _KEEP) + _KEEP * (w - len(c)) for c, w in zip(r, widths)).rstrip(_KEEP) for r in rows]
        return [_LINE.join(([around.replace("\n", _LINE)] if around else []) + lines)]

    @staticmethod
    def _plain(own: list) -> list[str]:
        """Rows and cells outside a table count as lines of text."""
        return [x if isinstance(x, str) else _LINE + " ".join(x) + _LINE for x in own]

    def text(self) -> str:
        while self.open:
            self._close()
        return _settle(self._plain(self.texts[0])).replace(_KEEP, " ")


def visible_text(html: str | None) -> str:
    """The text a reader sees; a null or empty page has none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every page."""
    rows = pages.select("page_id", "url", F.col("html").alias("_html"))
    render = map_columns(["_html"], lambda html: {"text": pa.array([visible_text(x.as_py()) for x in html], pa.string())})
    return rows.mapInArrow(render, "page_id long, url string, text string")
