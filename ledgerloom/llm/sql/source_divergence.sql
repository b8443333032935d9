-- Differences between the word shares of a language's sources, and their most overused terms.
with docs as (
    select doc_id, coalesce(lang, '') as lang, coalesce(source, '') as source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents),
words as (select lang, source, doc_id, unnest(terms) as term from docs),
kept as (select lang, term, count(*) as total from words
    group by all having count(distinct doc_id) >= 30),
counts as (select lang, source, term, count(*) as n from words group by all),
groups as (select distinct lang, source from docs),
grid as (
    select lang, source, term, total, coalesce(n, 0)::hugeint as n,
        sum(coalesce(n, 0)) over (partition by lang, source) as size,
        count(*) over (partition by lang, source) as v,
        sum(coalesce(n, 0)) over (partition by lang) as lang_size
    from groups join kept using (lang) left join counts using (lang, source, term)),
shares as (
    select *, 1 + 1000000000 * (n + 5) // (size + 5 * v) as p,
        1 + 1000000000 * (total::hugeint + 5) // (lang_size + 5 * v) as q
    from grid),
found as (
    select a.lang, a.source, 'pair' as part, b.source as item,
        coalesce((select sum(abs(x.p - y.p)) from shares x join shares y using (lang, term)
            where x.lang = a.lang and x.source = a.source and y.source = b.source), 0) as value
    from groups a join groups b on a.lang = b.lang and a.source <> b.source
    union all
    select lang, source, 'term', term, p - q from shares where n > 0 and p > q),
ranked as (
    select *, row_number() over (partition by lang, source, part order by value desc, item) as rank
    from found)
select lang, source, part, item, value::bigint as value, rank::int as rank
from ranked where part = 'pair' or rank <= 50
