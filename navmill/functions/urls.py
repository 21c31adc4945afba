"""Column expressions for normalizing and parsing URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    rtrim,
    substring_index,
    when,
)

from navmill.functions.text import strip

# File extensions that identify an image URL.
IMAGE_EXTENSIONS = ("svg", "png", "jpg", "jpeg", "webp", "gif", "ico")

_URL_PATH = r"\A\s*(?:[a-z][a-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def normalize_site_url(column: str) -> Column:
    """Normalize a domain to a URL with a protocol and no trailing slash, or null if blank."""
    domain = strip(column)
    url = when(domain.rlike(r"\Ahttps?://"), domain).when(
        domain != "", concat(lit("https://"), domain)
    )
    return rtrim(url, lit("/"))


def image_extension(column: str) -> Column:
    """Extract the image extension from a URL path, without the dot, or null if there is none.

    The host, the last segment's parameters, the query and the fragment are ignored.
    """
    path = regexp_extract(lower(column), _URL_PATH, 1)
    file_name = substring_index(substring_index(path, "/", -1), ";", 1)
    extension = substring_index(file_name, ".", -1)
    return when(file_name.contains(".") & extension.isin(*IMAGE_EXTENSIONS), extension)
