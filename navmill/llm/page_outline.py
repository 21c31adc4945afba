"""HTML parsing into a tree of containers and their text blocks. Runs on the executors.

Parsing is single-pass and non-recursive, so time and memory are linear at any nesting depth.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import blake2b
from html import unescape

# Raw text elements (content is not markup), void elements (no content) and inline elements.
RAW_TEXT_TAGS = frozenset("iframe noembed noframes script style textarea title".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture
    q ruby s samp select small span strike strong sub sup svg time tt u var""".split()
)
# Elements that belong to the surrounding text and are never an article's container.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header label menu nav noscript object select svg
    template video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
ARTICLE_BONUS = 3.0
# A container with an h1 and this much direct text is an article candidate regardless of its name.
STORY_CHARACTERS = 200
# These tags count as menus if they have at least MENU_LINKS links and no other text but headings.
MENU_CONTAINER_TAGS = frozenset("div section td".split())
MENU_LINKS = 3
# Path steps generic enough to be shared by unrelated parts of a page.
GENERIC_PATH_STEPS = frozenset("article div td".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes that describe a page's state or topic rather than an element's role.
_INCIDENTAL_CLASS = re.compile(
    r"(?:has|is|no|with|tag|category|author)[-_]|active$|current$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_CHARACTER = re.compile(r"\w")
_NUMBERED_PART = re.compile(r"(?<![a-z0-9])[a-f]*[0-9][0-9a-f]*(?![a-z0-9])|[0-9]+")
# Eight digits already exceed the Unicode range, and thousands would make unescape() raise.
_LONG_NUMERIC_CHARREF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

KEEP, SUSPECT, DROP = range(3)


class _Element:
    """An HTML element with its path ``step`` and its innermost ``block`` and ``container``.

    An element is dropped whenever its ``home`` is, which is usually the parent. The exception is an
    ``h1`` in an article's header: the header is dropped but the title is kept, so its ``home`` is
    the element enclosing the header, tracked in ``heads``.
    """

    __slots__ = "tag step verdict bonus parent home heads block container in_link in_article".split()

    def __init__(self, tag: str, attributes: str, parent: "_Element | None") -> None:
        self.tag, self.parent = tag, parent
        cached = (
            None if _RELEVANT_ATTRIBUTE.search(attributes) else _PLAIN_ELEMENTS.get(tag)
        )
        self.step, self.verdict, self.bonus, is_header = cached or _classify_element(
            tag, attributes
        )
        self.home = (parent.heads or parent) if tag == "h1" else parent
        self.block = parent.block if tag in INLINE_TAGS else self
        self.container = (
            self.home.container if tag in INLINE_TAGS or tag in TEXT_BLOCKS else self
        )
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.in_article = parent is not None and (
            parent.tag == "article" or parent.in_article
        )
        self.heads = None
        if self.in_article and (is_header or (parent.heads and self.verdict == KEEP)):
            self.heads = parent.heads or parent


def _classify_element(tag: str, attributes: str) -> tuple[str, int, float, bool]:
    """Return the path step, verdict, bonus and whether "header" is the only boilerplate marker."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes)[::-1]
    }
    classes, ids, roles = (
        values.get(name, "").split() for name in ("class", "id", "role")
    )
    classes = [name for name in classes if not _INCIDENTAL_CLASS.match(name)]
    labels = " ".join([*classes, *ids, *roles])
    words = {word.lower() for word in _NAME_WORD.findall(labels)}
    names = {_NUMBERED_PART.sub("*", name.lower()) for name in classes or ids}
    hidden = "hidden" in values or _INVISIBLE.search(values.get("style", ""))
    if hidden or tag in BOILERPLATE_TAGS:
        verdict = DROP
    elif tag == "form" or (
        tag not in HEADINGS and not words.isdisjoint(BOILERPLATE_WORDS)
    ):
        verdict = SUSPECT
    else:
        verdict = KEEP
    has_article_marker = tag in ARTICLE_WORDS or not words.isdisjoint(ARTICLE_WORDS)
    boilerplate_markers = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    is_header = boilerplate_markers == {"header"} and not hidden
    return (
        ".".join([tag, *sorted(names)]),
        verdict,
        ARTICLE_BONUS if has_article_marker else 1.0,
        is_header,
    )


# Most elements have no relevant attributes, so their classification is precomputed by tag.
_PLAIN_ELEMENTS = {
    tag: _classify_element(tag, "")
    for tag in INLINE_TAGS | TEXT_BLOCKS | BOILERPLATE_TAGS | GENERIC_PATH_STEPS | {""}
}


def _iter_tag_events(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes) for each tag."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        end_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        text = html[pos : markup.start()]
        pos = markup.end()
        if tag in RAW_TEXT_TAGS and not end_slash and not attributes.endswith("/"):
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        yield text, bool(end_slash), tag, attributes
    yield html[pos:], False, "br", ""


def _step_key(parent_key: bytes, step: str) -> bytes:
    return blake2b(parent_key + step.encode(), digest_size=12).digest()


def path_key(path: Sequence[str]) -> bytes:
    """Hash a path. Each digest is chained from its parent's, so depth adds no cost per step."""
    return reduce(_step_key, path, b"")


class PageOutline:
    """The text blocks of a page, excluding menus, ads, forms and comments.

    A container's *path* is the sequence of steps from the body down to it, such as ``div.post-*``
    and ``article``. Numbers become wildcards, so pages that share a template have the same paths.
    """

    def __init__(self, html: str) -> None:
        self._root = self._current = _Element("", "", None)
        self._elements: list[_Element] = []
        self._open: Counter[str] = Counter()
        runs = self._read(_LONG_NUMERIC_CHARREF.sub(r"&#\1", html))
        dropped = self._dropped(self._menus(runs))
        self._containers = [
            element
            for element in self._elements
            if element.container is element and element not in dropped
        ]
        self._blocks: list[tuple[_Element, str, int]] = []
        for run in runs:
            fragments = [
                (element, text) for element, text in run if element not in dropped
            ]
            if text := " ".join("".join(text for _, text in fragments).split()):
                link_length = sum(
                    len(text) for element, text in fragments if element.in_link
                )
                self._blocks.append(
                    (fragments[0][0].container, text, max(len(text) - link_length, 0))
                )
        self._own_text: Counter[_Element] = Counter()
        for container, _, length in self._blocks:
            self._own_text[container] += length
        headings = [
            node
            for node in self._elements
            if node.tag in HEADINGS and node not in dropped
        ]
        self._headed = {heading.container for heading in headings}
        h1_containers = (
            heading.container for heading in headings if heading.tag == "h1"
        )
        self._stories = {
            node for node in h1_containers if self._own_text[node] >= STORY_CHARACTERS
        }

    def _read(self, html: str) -> list[list[tuple[_Element, str]]]:
        """Build the element tree and return the text runs between block boundaries."""
        runs: list[list[tuple[_Element, str]]] = [[]]
        for text, is_end_tag, tag, attributes in _iter_tag_events(html):
            if text:
                runs[-1].append((self._current, unescape(text)))
            if (
                tag in VOID_TAGS
                or tag in RAW_TEXT_TAGS
                or tag in ("", "html", "head", "body")
            ):
                is_boundary = tag in ("br", "hr")
            else:
                is_boundary = tag not in INLINE_TAGS and not self._open["svg"]
                if is_end_tag:
                    self._close(tag)
                elif not (
                    tag in INLINE_TAGS and attributes.endswith(('"/', "'/", " /"))
                ):
                    self._start(tag, attributes)
            if is_boundary and runs[-1]:
                runs.append([])
        return runs

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS and not self._open["svg"]:
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.block.tag)
        self._current = _Element(tag, attributes, self._current)
        self._elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def _menus(self, runs: list[list[tuple[_Element, str]]]) -> set[_Element]:
        """Find link-only containers, plus link-only lists and paragraphs before the first h1."""
        text_elements = {
            element
            for run in runs
            for element, text in run
            if not (element.in_link or element.block.tag in HEADINGS)
            and _WORD_CHARACTER.search(text)
        }
        title_index = next(
            (i for i, element in enumerate(self._elements) if element.tag == "h1"), 0
        )
        menus, link_counts = set(), Counter()
        for index, element in reversed(list(enumerate(self._elements))):
            if element in text_elements or element.tag == "h1":
                text_elements.add(element.parent)
                continue
            link_counts[element.parent] += link_counts[element] + (element.tag == "a")
            if link_counts[element] >= MENU_LINKS and (
                element.tag in MENU_CONTAINER_TAGS or index < title_index
            ):
                menus.add(element)
        return menus

    def _dropped(self, menus: set[_Element]) -> set[_Element]:
        """Find the boilerplate elements, exempting ``SUSPECT`` ones that wrap the main content."""
        wrappers, h1_ancestors = set(), set()
        for element in reversed(self._elements):
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
            has_article_marker = element.tag == "article" or (
                element.bonus > 1 and element.verdict == KEEP
            )
            is_main = element.tag == "main" or (
                has_article_marker and element in h1_ancestors
            )
            if is_main or element in wrappers:
                wrappers.update((element, element.parent))
        dropped = set()
        for element in self._elements:
            max_verdict = SUSPECT if element in wrappers else KEEP
            if (
                element.verdict > max_verdict
                or element in menus
                or element.home in dropped
            ):
                dropped.add(element)
        return dropped

    def best_path(self) -> list[str]:
        """Return the path of the most likely article container, or an empty path for the body.

        A container's score is the length of its direct non-link text plus half its children's
        scores. If no container has an article marker, one with an h1 and enough text outranks any
        longer one. The selection then expands to an enclosing ``article``, or to a parent that adds
        only direct text, such as a title.
        """
        scores = self._own_text.copy()
        text_containers = set(+scores)
        child_keys = defaultdict(set)
        for container in reversed(self._containers):
            scores[container.parent.container] += scores[container] / 2
            if scores[container]:
                child_key = (
                    container
                    if container.step in GENERIC_PATH_STEPS
                    else container.step
                )
                child_keys[container.parent.container].add(child_key)
        candidates = [self._root, *self._containers]
        if self._stories and not any(
            node.bonus > 1 and scores[node] for node in candidates
        ):
            candidates = [node for node in candidates if node in self._stories]
        best = max(candidates, key=lambda node: scores[node] * node.bonus)
        ancestors = []
        while best is not self._root:
            ancestors.append(best)
            best = best.parent.container
        level = next(
            (i for i, container in enumerate(ancestors) if container.tag == "article"),
            None,
        )
        if level is None:
            parent = ancestors[1] if len(ancestors) > 1 else None
            level = int(parent in text_containers and len(child_keys[parent]) == 1)
        return [container.step for container in reversed(ancestors[level:])]

    def path_keys(self) -> list[bytes]:
        """Return the :func:`path_key` of every path that :meth:`text_at` can resolve."""
        keys = {self._root: path_key([])}
        for container in self._containers:
            if (parent_key := keys.get(container.parent.container)) is not None:
                keys[container] = _step_key(parent_key, container.step)
        return sorted(set(keys.values()))

    def _article_among(self, matches: list[_Element]) -> list[_Element]:
        """Filter ``matches`` to article containers if a heading identifies them, else keep all."""
        if not self._stories.isdisjoint(matches):
            lengths = self._own_text.copy()
            for container in reversed(self._containers):
                lengths[container.parent.container] += lengths[container]
            return [node for node in matches if lengths[node] >= STORY_CHARACTERS]
        longest = max(matches, key=self._own_text.__getitem__)
        if longest not in self._headed:
            return matches
        parents = {container.parent.container for container in self._containers}
        return [
            node
            for node in matches
            if node is longest
            or node in parents
            or self._own_text[node] >= STORY_CHARACTERS
        ]

    def text_at(self, path: Sequence[str]) -> str | None:
        """Return the text blocks under ``path``, one per line, or None if no container matches.

        If the path ends in a generic step such as a bare ``div`` and a heading identifies the
        article container, other matches with little text are excluded.
        """
        depths = {self._root: 0}
        for container in self._containers:
            depth = depths.get(container.parent.container, len(path))
            if depth < len(path) and container.step == path[depth]:
                depths[container] = depth + 1
        matches = [
            container for container, depth in depths.items() if depth == len(path)
        ]
        if not matches:
            return None
        selected = set(
            self._article_among(matches)
            if path and path[-1] in GENERIC_PATH_STEPS
            else matches
        )
        for container in self._containers:
            if container.parent.container in selected:
                selected.add(container)
        return "\n".join(text for node, text, _ in self._blocks if node in selected)
