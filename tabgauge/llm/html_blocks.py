"""Parse HTML pages into text blocks annotated with markup metadata."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TYPE = "struct<text: string, link_chars: int, tag: string, zone: string, container: int, article: int>"
ARTICLE = "article"
FURNITURE = "furniture"
PAGE = "page"
HIDDEN = "hidden"

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body div footer form main nav section".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote caption center dd details dialog dl dt fieldset figcaption figure h1 h2 h3
    h4 h5 h6 header hr li menu ol p pre summary table td th tr ul""".split()
)
HEADING_TAGS = ["h1", "h2", "h3", "h4", "h5", "h6"]
CLOSED_BY_SIBLING = frozenset("a dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or ARIA role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# A class such as has-sidebar or comments-open describes an element's content, not the element.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|comments[-_](?:open|closed|enabled))"
)
# Headings that start a comment section, in English, German, French and Spanish.
COMMENTS_HEADING = re.compile(
    r"(?i)(?:(?:\d+ |reader |user )?(?:comments|kommentare|commentaires|comentarios)"
    r"|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply))(?: \(\d+\))?:?"
)
# Minimum ratio of non-article paragraph text to article text to treat linked articles as teasers.
TEASER_RATIO = 3
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    text: str
    link_chars: int
    tag: str
    zone: str
    container: int
    article: int


class _Element(NamedTuple):
    tag: str
    block: str
    zone: str
    container: int
    inner_container: int
    in_link: bool
    article: int


class _CommentThread(NamedTuple):
    """A comment section, ending with its container or at a heading of equal or higher rank."""

    heading: str
    container_depth: int


def split_blocks(html: str | None) -> list[Block]:
    """Return the non-empty blocks in page order, as ``BLOCK_TYPE``. Tolerates malformed HTML.

    ``zone`` indicates whether the markup places a block in an article, in boilerplate, or elsewhere
    on the page. ``container`` identifies the enclosing container element, and ``article``
    identifies the outermost enclosing article, falling back to the main element.
    """
    parser = _BlockParser()
    # The parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return _mark_teasers_as_boilerplate(parser.blocks)


def _mark_teasers_as_boilerplate(blocks: list[Block]) -> list[Block]:
    """Mark article blocks as boilerplate if they are only teasers linking to other stories."""
    article_blocks = [block for block in blocks if block.zone == ARTICLE]
    titles = [block for block in article_blocks if block.tag in HEADING_TAGS]
    if not titles or any(title.tag == "h1" or not title.link_chars for title in titles):
        return blocks
    page_chars = sum(
        len(block.text) for block in blocks if block.zone == PAGE and block.tag == "p"
    )
    if page_chars < TEASER_RATIO * sum(len(block.text) for block in article_blocks):
        return blocks
    return [
        block._replace(zone=FURNITURE) if block.zone == ARTICLE else block
        for block in blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.link_chars = self.n_elements = 0
        self.path = [_Element("", "", PAGE, 0, 0, False, 0)]
        self.open_tags: Counter[str] = Counter()
        self.zones_with_prose: set[str] = set()
        self.thread: _CommentThread | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in CLOSED_BY_SIBLING and self.path[-1].tag == tag:
            self.handle_endtag(tag)
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID_TAGS:
            return
        parent = self.path[-1]
        zone = _classify_zone(tag, dict(attrs), parent)
        # Treat a nested article that follows article prose as a reader comment.
        if (
            tag == "article"
            and self.open_tags[tag]
            and ARTICLE in self.zones_with_prose
        ):
            zone = FURNITURE if zone == ARTICLE else zone
        is_outermost = (
            not self.open_tags[tag] if tag == "article" else not parent.article
        )
        self.n_elements += 1
        self.open_tags[tag] += 1
        self.path.append(
            _Element(
                tag,
                tag if tag in BLOCK_TAGS else parent.block,
                zone,
                parent.inner_container if tag in BLOCK_TAGS else parent.container,
                self.n_elements if tag in CONTAINER_TAGS else parent.inner_container,
                parent.in_link
                or tag == "a"
                and any(name == "href" for name, _ in attrs),
                self.n_elements if zone == ARTICLE and is_outermost else parent.article,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            closed_tag = self.path.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        if self.thread and len(self.path) <= self.thread.container_depth:
            self.thread = None

    def handle_data(self, data: str) -> None:
        if self.path[-1].zone != HIDDEN:
            self.pieces.append(data)
            self.link_chars += (
                len(" ".join(data.split())) if self.path[-1].in_link else 0
            )

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            element = self.path[-1]
            if element.block in HEADING_TAGS:
                self.follow_thread(element.block, text)
            zone = FURNITURE if self.thread else element.zone
            if element.block == "p" and zone != FURNITURE:
                self.zones_with_prose.add(zone)
            self.blocks.append(
                Block(
                    text,
                    self.link_chars,
                    element.block,
                    zone,
                    element.container,
                    element.article,
                )
            )
        self.pieces, self.link_chars = [], 0

    def follow_thread(self, heading_tag: str, title: str) -> None:
        if self.thread and heading_tag <= self.thread.heading:
            self.thread = None
        # A heading that precedes all prose or contains a link only refers to the comment section.
        can_start_thread = (
            not self.thread and self.zones_with_prose and not self.link_chars
        )
        if (
            can_start_thread
            and heading_tag != "h1"
            and COMMENTS_HEADING.fullmatch(title)
        ):
            depths = reversed(range(len(self.path)))
            depth = next(
                (depth for depth in depths if self.path[depth].tag in CONTAINER_TAGS), 0
            )
            self.thread = _CommentThread(heading_tag, depth)


def _classify_zone(tag: str, attrs: dict[str, str | None], parent: _Element) -> str:
    is_hidden = "hidden" in attrs or INVISIBLE_STYLE.search(attrs.get("style") or "")
    if parent.zone == HIDDEN or tag in HIDDEN_TAGS or is_hidden:
        return HIDDEN
    if tag in ("html", "body"):
        return PAGE
    if tag == "main" or attrs.get("role") == "main":
        return ARTICLE
    attr_text = " ".join(filter(None, map(attrs.get, ("class", "id", "role")))).lower()
    markers = BOILERPLATE_TAGS & {tag}
    if attr_text:
        markers |= BOILERPLATE_WORDS.intersection(
            re.findall("[a-z]+", MODIFIER_CLASS_PATTERN.sub("", attr_text))
        )
    # A header inside an article contains its title, so it is not boilerplate.
    if markers - {"header"} if parent.zone == ARTICLE else markers:
        return FURNITURE if tag in BLOCK_TAGS else HIDDEN
    # Some sites wrap the whole page in a form.
    if tag == "article" and (parent.zone != FURNITURE or parent.block == "form"):
        return ARTICLE
    return parent.zone
