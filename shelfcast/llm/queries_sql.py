"""DuckDB SQL reference implementations of two corpus queries, used by the tests to compute expected results."""

TOP_INNER_PRODUCTS = """
with usable as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scored as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint as score
    from usable q join usable c on q.vec_id != c.vec_id
    where q.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored
qualify rank <= 5
"""

REMOVE_REPEATED_PASSAGES = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), windows as (
    select doc_id, place, string_agg(word, ' ') over ahead as passage
    from words
    window ahead as (partition by doc_id order by place rows between current row and 12 following)
    qualify count(*) over ahead = 13
), repeats as (
    select doc_id, place from windows qualify doc_id > min(doc_id) over (partition by passage)
), kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
    from words anti join (select doc_id, unnest(range(place, place + 13)) as place from repeats) using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(text, '')) as kept_sha256
from split left join kept using (doc_id)
"""
