"""Image reference extraction from HTML pages. Runs on the executors."""

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

from pyspark import cloudpickle

# Attributes of an img tag that can hold its URL, including lazy-loading variants.
SOURCE_ATTRIBUTES = ("src", "data-src", "data-lazy-src", "data-original", "data-image")
# Attributes of an img tag that describe the image.
LABEL_ATTRIBUTES = ("alt", "title", "id", "class")

# Eight digits already exceed the Unicode range; thousands of digits would make the parser raise.
_LONG_NUMERIC_CHARREF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# URL components, based on RFC 3986 appendix B, and the whitespace that browsers strip from URLs.
_URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
)
_IGNORED_IN_URL = re.compile(r"\A[\x00-\x20]+|[\t\n\r]")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ImageTagParser(HTMLParser):
    """HTML parser that collects the attributes of tags that can reference an image."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.tags: dict[str, list[dict[str, str]]] = {"img": [], "meta": [], "link": []}
        self._last_section_end = html.rfind("]]>")
        # Skip close(), so an unclosed tag or comment runs to the end of the page as in a browser.
        # Calling it would retry from every later '<' and take quadratic time.
        self.feed(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in self.tags:
            self.tags[tag].append({name: value or "" for name, value in attrs})

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """End a ``<![`` at the next ``>`` as browsers do, unless it is a terminated CDATA section.

        The base class either waits for a terminator or raises, losing the rest of the page.
        """
        if i < self._last_section_end and self.rawdata.startswith("<![CDATA[", i):
            return self.rawdata.index("]]>", i) + 3
        return self.parse_bogus_comment(i)

    def references(self) -> Iterator[tuple[str, str, str]]:
        """Yield (kind, raw URL, label) for img tags, then the Open Graph image, then icons."""
        for tag in self.tags["img"]:
            label = " ".join(tag.get(name, "") for name in LABEL_ATTRIBUTES)
            first_srcset_url = (
                tag.get("srcset", "").partition(",")[0].strip().partition(" ")[0]
            )
            urls = [
                *(tag.get(name, "") for name in SOURCE_ATTRIBUTES),
                first_srcset_url,
            ]
            yield from (
                ("img", url, label) for url in urls if not url.startswith("data:")
            )
        og_images = [
            tag for tag in self.tags["meta"] if tag.get("property") == "og:image"
        ]
        yield from (("og", tag.get("content", ""), "") for tag in og_images[:1])
        icons = [
            tag for tag in self.tags["link"] if "icon" in tag.get("rel", "").lower()
        ]
        yield from (("icon", tag.get("href", ""), "") for tag in icons)


def _remove_dot_segments(path: str) -> str:
    root, resolved = "/" * path.startswith("/"), []
    segments = path[len(root) :].split("/")
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    return root + "/".join(resolved + [""] * (segments[-1] in (".", "..")))


def _split_url(url: str) -> tuple[str, ...]:
    """Return scheme, authority, path, query and fragment with delimiters, or '' where absent."""
    urlsplit(url)  # Raises ValueError for a malformed host.
    return _URL_PARTS.fullmatch(_IGNORED_IN_URL.sub("", url)).groups("")


def resolve_url(base_url: str, reference: str) -> str:
    """Resolve ``reference`` against ``base_url`` according to RFC 3986, section 5.2.

    ``urllib.parse.urljoin`` deviates from the RFC: it drops empty segments, and keeps dot segments
    when the reference includes a host.
    """
    scheme, authority, path, query, fragment = _split_url(reference)
    base_scheme, base_authority, base_path, base_query, _ = _split_url(base_url)
    if not (scheme or authority or path):
        return (
            base_scheme.lower()
            + base_authority
            + base_path
            + (query or base_query)
            + fragment
        )
    if not (scheme or authority):
        authority = base_authority
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or "/" * bool(authority)
            ) + path
    path = _remove_dot_segments(path)
    return (scheme or base_scheme).lower() + authority + path + query + fragment


def extract_image_references(
    html: str, page_url: str | None
) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, absolute URL, label) for each image reference, skipping unresolvable URLs.

    Without a ``page_url``, URLs are returned unchanged.
    """
    for kind, url, label in _ImageTagParser(
        _LONG_NUMERIC_CHARREF.sub(r"&#\1", html)
    ).references():
        if not url:
            continue
        try:
            yield kind, resolve_url(page_url, url) if page_url else url, label
        except ValueError:
            continue
