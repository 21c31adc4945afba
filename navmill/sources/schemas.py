"""Schemas of the raw tables. Dates and amounts arrive as strings."""

from collections.abc import Mapping

Columns = Mapping[str, str]

NAV_HISTORY: Columns = {
    "scheme_code": "bigint",
    "date": "string",
    "nav": "string",
    "scheme_name": "string",
    "isin": "string",
}

SCHEME_MASTER: Columns = {
    "scheme_code": "bigint",
    "isin": "string",
    "isin2": "string",
    "scheme_name": "string",
    "amc": "string",
    "scheme_type": "string",
    "category": "string",
    "category_sub": "string",
    "category_group_clean": "string",
    "category_group": "string",
    "scheme_plan": "string",
    "scheme_option": "string",
    "first_date": "string",
    "last_date": "string",
    "is_active": "boolean",
    "is_stale": "boolean",
    "txic_code": "string",
    "aaum_cr_quarterly_avg": "string",
    "aaum_quarter": "string",
    "aaum_quarter_end": "string",
    "nav_date": "string",
    "nav": "string",
}

NAV_FEED: Columns = {
    "feed_id": "bigint",
    "received_at": "timestamp",
    "scheme_code": "bigint",
    "date": "string",
    "nav": "string",
}

SCHEME_BLOCKLIST: Columns = {"scheme_code": "bigint", "note": "string"}

LOGO_MAPPING: Columns = {
    "row_id": "bigint",
    "amc": "string",
    "domain": "string",
    "logo_url": "string",
    "status": "string",
}

AMC_PAGES: Columns = {
    "fetch_id": "bigint",
    "domain": "string",
    "url": "string",
    "html": "string",
}

IMAGE_RESPONSES: Columns = {
    "response_id": "bigint",
    "url": "string",
    "content_type": "string",
    "http_status": "int",
}

TABLES: Mapping[str, Columns] = {
    "nav_history": NAV_HISTORY,
    "scheme_master": SCHEME_MASTER,
    "nav_feed": NAV_FEED,
    "scheme_blocklist": SCHEME_BLOCKLIST,
    "logo_mapping": LOGO_MAPPING,
    "logo_progress": LOGO_MAPPING,
    "amc_pages": AMC_PAGES,
    "image_responses": IMAGE_RESPONSES,
}


def to_ddl(schema: Columns) -> str:
    """Convert ``schema`` to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
