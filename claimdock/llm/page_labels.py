"""Weak labels for the URL filter, derived from the content quality of unlabelled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.llm.quality import score_quality

_HIDDEN_CONTENT_PATTERN = (
    r"r'(?is)<!--.*?(?:-->|\z)|<(head|script|style|nav|footer)\b.*?(?:</\1\s*>|\z)'"
)
_BLOCK_TAG_PATTERN = r"r'(?i)</?(?:p|br|div|li|tr|h[1-6]|article|section)\b[^<>]*+>'"
_TAG_PATTERN = r"r'</?[a-zA-Z!][^<>]*+>'"

# Named entities produced by HTML escaping. Decode the ampersand last to avoid double unescaping.
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&"}


def extract_visible_text(html_col: str) -> str:
    """Return SQL that strips markup and navigation from a page, leaving one text block per line."""
    text_sql = f"regexp_replace({html_col}, {_HIDDEN_CONTENT_PATTERN}, '')"
    text_sql = f"regexp_replace(regexp_replace({text_sql}, {_BLOCK_TAG_PATTERN}, chr(10)), {_TAG_PATTERN}, '')"
    for entity, character in _HTML_ENTITIES.items():
        text_sql = f"replace({text_sql}, '{entity}', '{character}')"
    return text_sql


def label_by_content(pages_df: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `bad` (text fails the quality filter; null if not fetched)."""
    visible_text_df = pages_df.selectExpr(
        "page_id as doc_id",
        f"{extract_visible_text('html')} as text",
        "url",
        "html is not null as fetched",
    )
    scores_df = score_quality(visible_text_df, carry=["url", "fetched"]).scores
    return scores_df.selectExpr(
        "doc_id as page_id", "carried.url", "if(carried.fetched, not kept, null) as bad"
    )
