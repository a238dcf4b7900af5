"""Parse HTML into a tree of visible content, tolerating omitted and misnested tags as browsers do."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HIDDEN_TAGS = RAW_TEXT_TAGS - {"textarea", "xmp"} | tag_set(
    "audio canvas datalist defs desc metadata rp template video"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
BLOCK_TAGS = (HEADING_TAGS | LISTS) | tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup hr legend li listing main nav p pre search section summary table xmp"
)
TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
TABLE_PART_TAGS = ROW_GROUPS | CELLS | {"caption", "tr"}
SCOPE_TAGS = CELLS | tag_set("caption object table template")
SPECIAL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | SCOPE_TAGS

# A start tag in the first set closes an open element in the second, unless one in the third was opened after it.
IMPLIED_END_TAGS = (
    ({"li"}, {"li"}, SPECIAL_TAGS - tag_set("address div p")),
    ({"dd", "dt"}, {"dd", "dt"}, SPECIAL_TAGS - tag_set("address div p")),
    (BLOCK_TAGS, {"p"}, SCOPE_TAGS | {"button"}),
    (HEADING_TAGS, HEADING_TAGS, SPECIAL_TAGS),
    (TABLE_PART_TAGS, CELLS | {"caption"}, {"table", "template"}),
    (TABLE_PART_TAGS - CELLS, {"tr"}, {"table", "template"}),
    (ROW_GROUPS | {"caption"}, ROW_GROUPS, {"table", "template"}),
    ({"table"}, {"table"}, SCOPE_TAGS),
    ({"a"}, {"a"}, SPECIAL_TAGS),
    ({"optgroup", "option"}, {"option"}, SPECIAL_TAGS),
    ({"rp", "rt"}, {"rp", "rt"}, SPECIAL_TAGS | {"ruby"}),
)
IMPLIED_PARENTS = {
    "td": {"table": "tbody", **dict.fromkeys(ROW_GROUPS, "tr")},
    "tr": {"table": "tbody"},
}
IMPLIED_PARENTS["th"] = IMPLIED_PARENTS["td"]
# Deeper elements keep their text but add no layout of their own.
MAX_DEPTH = 100

MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) (?P<closed>>?)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
DECLARATION = re.compile(r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)")


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    visible: bool = True
    ended: bool = False


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``("text", tag, text)``, ``("start", tag, attributes)`` and ``("end", tag, "")`` tokens.

    Text tokens only have a tag inside raw text elements.
    """
    offset = 0
    while markup := MARKUP.search(html, offset):
        if markup.start() > offset:
            yield "text", "", _unescape(html[offset : markup.start()])
        offset = markup.end()
        if markup["closed"]:
            tag = markup["tag"].lower()
            yield "end" if markup["end"] else "start", tag, markup["attributes"]
            is_empty_svg_title = tag == "title" and markup["attributes"].endswith("/")
            if tag in RAW_TEXT_TAGS and not markup["end"] and not is_empty_svg_title:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(html, offset)
                    .start()
                )
                yield "text", tag, (
                    _unescape(html[offset:end])
                    if tag == "textarea"
                    else html[offset:end]
                )
                offset = end
    yield "text", "", _unescape(html[offset:])


def _unescape(text: str) -> str:
    """Decode character references. Oversized numeric references are replaced first so Python never parses them."""
    return (
        unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_style_rules(stylesheets: Iterable[str]) -> dict[str, dict[str, str]]:
    """Map each CSS selector to its layout declarations, skipping conditional rules such as ``@media print``."""
    rules = defaultdict(dict)
    for stylesheet in stylesheets:
        selector_stack = []
        parts = re.split(r"([{}])", STYLE_COMMENT.sub("", stylesheet))
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                selector_stack.append(text.rpartition(";")[2])
            elif selector_stack:
                selectors, declarations = selector_stack.pop(), dict(
                    DECLARATION.findall(text.lower())
                )
                for selector in [] if selector_stack else selectors.split(","):
                    rules[selector.strip()].update(declarations)
    return {
        selector: declarations
        for selector, declarations in rules.items()
        if declarations
    }


def _build_styled_element(
    tag: str, attribute_text: str, rules: dict[str, dict[str, str]]
) -> Element:
    """Build an element, applying default, tag, class, id and inline styles in order of increasing precedence."""
    matches = ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in reversed(matches)}
    style = (
        {"display": "none"}
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes
        else {}
    )
    if rules:
        class_selectors, id_selector = [
            f".{name}" for name in attributes.get("class", "").split()
        ], f"#{attributes.get('id', '')}"
        for selector in (
            tag,
            *class_selectors,
            *(tag + name for name in class_selectors),
            id_selector,
            tag + id_selector,
        ):
            style.update(rules.get(selector, ()))
    if "style" in attributes:
        style.update(DECLARATION.findall(attributes["style"].lower()))
    return Element(
        tag, attributes, style | {"display": "none"} if tag in HIDDEN_TAGS else style
    )


class _TreeBuilder:
    def __init__(self):
        self.stack = [Element("body")]
        self.depths = defaultdict(list)
        self.special_depths = [0]

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self.depths[tag][-1] for tag in self.depths.keys() & tags), default=0
        )

    def close(self, depth: int) -> None:
        while len(self.stack) > depth or self.stack[-1].ended:
            tag = self.stack.pop().tag
            self.depths[tag].pop()
            if not self.depths[tag]:
                del self.depths[tag]
            if tag in SPECIAL_TAGS:
                self.special_depths.pop()

    def attach(self, node: Element | str) -> bool:
        """Append a node to the current element and return whether it was added.

        A collapsed ``details`` element shows only its summary, so its other children are dropped.
        """
        parent = self.stack[-1]
        tag = getattr(node, "tag", None)
        if (
            parent.tag == "details"
            and "open" not in parent.attributes
            and tag != "summary"
        ):
            return False
        if (
            parent.tag in TABLE_STRUCTURE_TAGS
            and tag not in TABLE_PART_TAGS
            and len(self.stack) <= MAX_DEPTH
        ):
            # Content outside a table's cells is rendered before the table.
            parent = self.stack[self.innermost(["table"])]
        parent.children.append(node)
        return True

    def text(self, text: str) -> None:
        if text:
            self.attach(text if self.stack[-1].visible else " ")

    def start(self, element: Element, self_closing: bool = False) -> None:
        tag = element.tag
        if tag in TABLE_PART_TAGS and "table" not in self.depths:
            return self.text(" ")
        for start_tags, tags_to_close, boundary_tags in IMPLIED_END_TAGS:
            if (
                tag in start_tags
                and (depth := self.innermost(tags_to_close))
                and depth >= self.innermost(boundary_tags)
            ):
                self.close(depth)
        while implied_parent := IMPLIED_PARENTS.get(tag, {}).get(self.stack[-1].tag):
            self.start(Element(implied_parent))

        parent = self.stack[-1]
        visibility = element.style.get("visibility")
        element.visible = (
            visibility == "visible"
            or parent.visible
            and visibility not in ("hidden", "collapse")
        )
        if element.style.get("display") != "none":
            if len(self.stack) < MAX_DEPTH or tag in VOID_TAGS:
                self.attach(element)
            elif self.attach(Element("div") if tag in SPECIAL_TAGS else ""):
                element.children = parent.children
        if tag not in VOID_TAGS and not (
            self_closing
            and {"math", "svg"} & {tag, *self.depths.keys() & ("math", "svg")}
        ):
            self.depths[tag].append(len(self.stack))
            if tag in SPECIAL_TAGS:
                self.special_depths.append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        depth = self.innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        boundary_tags = (
            ["table", "template"]
            if tag in TABLE_PART_TAGS | {"table"}
            else SCOPE_TAGS | LISTS if tag == "li" else SCOPE_TAGS
        )
        if depth and (depth >= self.special_depths[-1] or tag == "template"):
            self.close(depth)
        elif depth and depth >= self.innermost(boundary_tags):
            # An inline element cannot close the blocks opened inside it, so it stays open until they close.
            self.stack[depth].ended = True
            self.close(
                depth if tag in SPECIAL_TAGS or tag in HIDDEN_TAGS else len(self.stack)
            )
        elif tag in ("br", "p"):
            self.attach(Element(tag))


def parse_visible_tree(html: str) -> Element:
    """Parse a page and return its body with hidden content removed.

    ``html``, ``head`` and ``body`` are always implied, since head content is never displayed anyway.
    """
    tokens = list(
        _tokenize(
            re.sub(
                r"\r\n?",
                "\n",
                html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", ""),
            )
        )
    )
    rules = _parse_style_rules(
        text for kind, tag, text in tokens if (kind, tag) == ("text", "style")
    )
    builder = _TreeBuilder()
    for kind, tag, text in tokens:
        if kind == "text":
            builder.text(text)
        elif tag in ("html", "head", "body", "colgroup"):
            continue
        elif kind == "start":
            builder.start(_build_styled_element(tag, text, rules), text.endswith("/"))
        else:
            builder.end(tag)
    return builder.stack[0]
