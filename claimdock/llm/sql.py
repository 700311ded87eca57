"""DuckDB reference queries that tests run on the same input tables to validate job output."""

CONTAMINATION_REPORT = r"""
with texts as (
    select false as is_item, row_number() over () as row_no, doc_id as id, text from documents
    union all
    select true, row_number() over (), item_id, text from benchmark
),
worded as materialized (
    select is_item, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
),
windows as (
    select id as item_id, least(len(words), 10) as width, unnest(
        [array_to_string(words[i:i + 9], ' ') for i in range(1, greatest(len(words) - 8, 2))]
    ) as phrase
    from worded where is_item and len(words) > 0
),
stretches as (
    select row_no, unnest(range(1, len(words) - width + 2)) as start, unnest(
        [array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]
    ) as phrase
    from worded, (select distinct width from windows) where not is_item
),
hits as (
    select row_no, item_id::varchar as item, unnest(range(start, start + width)) as place
    from stretches join windows using (phrase)
),
found as (
    select row_no, count(distinct place) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as items
    from hits group by row_no
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit,
    coalesce(n_items, 0) as n_items, sha256(coalesce(items, '')) as items_sha256,
    n_hit is not null as contaminated
from worded left join found using (row_no) where not is_item
"""
