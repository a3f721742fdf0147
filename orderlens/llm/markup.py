"""Text blocks of an HTML page with the containers they stand in."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start and end part blocks of text; all others run within a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
# Blocks that are text rather than hold it.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary td th tr tbody thead tfoot "
                    "table ul ol dl address".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag ends an open element of the other kinds, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
NEVER_TEXT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object select script style "
                       "svg template textarea title".split())
# Words for page furniture in class and id names.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promoted related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
# Words that say where or how something stands, not what it is.
LAYOUT = frozenset(
    "area article articles bar block body bottom box btn button buttons col column container content desktop fixed form "
    "full global group header icon icons inner item items left link links list main mobile module outer overlay page "
    "panel post posts right row section site slot stories story text title top unit wrap wrapper".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
# The share of a page's text outside links that counts as nearly all of it.
NEARLY_ALL = 0.9


NO_PATH = -1
# A tag that runs into the next one; quoted values may hold "<".
UNENDED = re.compile(r"""(<[/a-zA-Z](?:[^<>"']++|"[^"]*+"|'[^']*+')*+)(?=<)""")


@dataclass(slots=True)
class Element:
    """An open element.  ``path`` numbers the path of the container it stands in, itself included."""

    tag: str
    path: int = NO_PATH
    hidden: bool = False
    container: bool = False
    inside_article: bool = False
    only_headings: bool = False


@dataclass(slots=True)
class Block:
    """A block's text, the characters of it in links, and the number of its container's path."""

    text: str
    linked: int
    path: int


def _words(name: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())


def _is_furniture(name: str) -> bool:
    """Whether a class or id name stands for page furniture: ``related-posts`` and ``topAd`` do,
    ``market-share`` doesn't, as it names something else as well."""
    words = {word for word in _words(name) if len(word) > 1}
    return not FURNITURE.isdisjoint(words) and words <= FURNITURE | LAYOUT


class PageBlocks(HTMLParser):
    """Collects the blocks of a page outside scripts, forms and page furniture.

    Containers with the same tags and class names all the way down share a path.  ``steps`` holds
    each path's parent and last step, parents first.  Every tag takes about the same
    time however deep it stands.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.steps: list[tuple[int, str]] = []
        self.numbers: dict[tuple[int, str], int] = {}
        self.open: list[Element] = []
        # Depths of open blocks, and how often each tag is open: in all, and since each open container.
        self.block_depths: list[int] = []
        self.open_tags: dict[str, int] = {}
        self.scopes: list[dict[str, int]] = [{}]
        self.text: list[str] = []
        self.linked = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.open[-1].path if self.open else NO_PATH))
        self.text, self.linked = [], 0

    def push(self, element: Element) -> None:
        tag = element.tag
        self.links += tag == "a"
        if tag in BLOCKS:
            self.block_depths.append(len(self.open))
        self.open.append(element)
        for counts in (self.open_tags, self.scopes[-1]):
            counts[tag] = counts.get(tag, 0) + 1
        if element.container:
            self.scopes.append({})

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.links -= element.tag == "a"
            if element.tag in BLOCKS:
                self.block_depths.pop()
            if element.container:
                self.scopes.pop()
            for counts in (self.open_tags, self.scopes[-1]):
                counts[element.tag] -= 1

    def end_open(self, tags: set[str], across: frozenset[str] | set[str]) -> None:
        """End the innermost open block of ``tags``, unless a block outside ``across`` is nearer."""
        for depth in reversed(self.block_depths):
            tag = self.open[depth].tag
            if tag in tags:
                self.close_to(depth)
                return
            if tag not in across:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.end_open({"p"}, set())
            if tag in ENDS:
                self.end_open(ENDS[tag], {"p"})
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        above = self.open[-1] if self.open else Element("")
        attributes = dict(attrs)
        names = " ".join(filter(None, (attributes.get("class"), attributes.get("id")))).split()
        article = above.inside_article or tag in ("article", "main")
        root = tag in ("html", "body", "main", "article")
        hidden = above.hidden or tag in NEVER_TEXT or (tag == "header" and not article) or (not root and (
            any(map(_is_furniture, names)) or attributes.get("role") in ROLES or "hidden" in attributes))
        container = tag in BLOCKS and tag not in TEXTUAL
        path = above.path
        if container:
            step = (path, ".".join([tag, *sorted({word for name in names for word in _words(name)})]))
            path = self.numbers.setdefault(step, len(self.steps))
            if path == len(self.steps):
                self.steps.append(step)
        self.push(Element(tag, path, hidden, container, article,
                          (above.only_headings or tag == "header") and tag not in HEADINGS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        # Within a line, an end tag reaches no further than the nearest container.
        if not (self.open_tags if tag in BLOCKS else self.scopes[-1]).get(tag):
            return
        depth = len(self.open) - 1
        while self.open[depth].tag != tag:
            depth -= 1
        self.close_to(depth)

    def handle_data(self, data: str) -> None:
        if self.open and (self.open[-1].hidden or self.open[-1].only_headings):
            return
        self.text.append(data)
        if self.links:
            self.linked += len(data)

    def path_text(self, path: int) -> str:
        steps = []
        while path != NO_PATH:
            path, step = self.steps[path]
            steps.append(step)
        return ">".join(reversed(steps))

    def path_number(self, text: str | None) -> int | None:
        """The number of the path that is written as ``text``, if the page has it."""
        path = NO_PATH
        for step in (text or "").split(">"):
            path = self.numbers.get((path, step))
            if path is None:
                return None
        return path


def _ended(html: str) -> str:
    """``html`` with an end for tags and comments that have none.  The parser would look for the
    end anew at each of them, through the whole rest of the page."""
    html = UNENDED.sub(r"\1>", html)
    ended = html.rfind(">")
    is_open = html.find("<!--", html.rfind("-->") + 1) >= 0 or any(html.rfind(start) > ended for start in ("</", "<!", "<?"))
    return f"{html}-->" if is_open else html


def page_blocks(html: str | None) -> PageBlocks:
    """The blocks of ``html``.  An open comment hides the rest of the page, as in a browser."""
    page = PageBlocks()
    page.feed(_ended(html or ""))
    page.close()
    page.flush()
    return page


def _unlinked(block: Block) -> int:
    return max(len(block.text) - 2 * block.linked, 0)


def own_texts(page: PageBlocks) -> list[int]:
    """For each path the characters outside links of the blocks right inside it."""
    own = [0] * len(page.steps)
    for block in page.blocks:
        if block.path != NO_PATH:
            own[block.path] += _unlinked(block)
    return own


def whole_container(page: PageBlocks, part: int, own: list[int]) -> int:
    """The path of the whole text that the container at ``part`` belongs to.

    That is the outermost article around it, or else the main element.  Pages with neither
    have it in the nearest container with nearly all text outside links, or in the outermost
    one around that with such text of its own, like a title above the sections.  The body is
    taken only if no container inside it has nearly all text.
    """
    around = [part]
    while (above := page.steps[around[-1]][0]) != NO_PATH:
        around.append(above)
    tags = [page.steps[path][1].split(".")[0] for path in around]
    for root in ("article", "main"):
        if root in tags:
            return around[len(tags) - 1 - tags[::-1].index(root)]
    held = list(own)
    for path in range(len(held) - 1, -1, -1):
        if (above := page.steps[path][0]) != NO_PATH:
            held[above] += held[path]
    total = sum(map(_unlinked, page.blocks))
    at = next((i for i, path in enumerate(around) if held[path] >= NEARLY_ALL * total), 0)
    titled = [i for i in range(at, len(around)) if tags[i] not in ("body", "html") and own[around[i]]]
    return around[max([at, *titled])]


def best_container(page: PageBlocks) -> tuple[int, float] | None:
    """The path of a page's main text and the score that led to it, or None without containers.

    A container scores the characters outside links of its own blocks, and half of those of the
    containers right inside it.  Of equal scores the first in the page wins.
    """
    if all(block.path == NO_PATH for block in page.blocks):
        return None
    own = own_texts(page)
    scores = [float(n) for n in own]
    for (above, _), n in zip(page.steps, own, strict=True):
        if above != NO_PATH:
            scores[above] += 0.5 * n
    best = max(range(len(scores)), key=lambda path: (scores[path], -path))
    return whole_container(page, best, own), scores[best]


def main_text(page: PageBlocks, path: str | None) -> str:
    """The blocks inside the containers with ``path``, two line ends between them.  Pages
    without such text use their own best container; text outside all containers is its own."""
    def inside(top: int) -> list[Block]:
        within = [False] * len(page.steps)
        for number, (above, _) in enumerate(page.steps):
            within[number] = number == top or (above != NO_PATH and within[above])
        return [block for block in page.blocks if block.path != NO_PATH and within[block.path]]

    top = page.path_number(path)
    found = inside(top) if top is not None else []
    if not found:
        best = best_container(page)
        found = inside(best[0]) if best else page.blocks
    return "\n\n".join(block.text for block in found)
