"""DuckDB statements that state what the fact-table jobs return.

They are independent restatements used by the tests: the same rules written
in another engine's SQL over the same tables (registered as views named after
the tables).  ``FACTS_CTE`` defines ``docs`` (parsed JSON-object rows),
``sanctions``, ``joined`` (every pair of the join) and ``scoped``.
"""

from __future__ import annotations


def strict_list(prop: str) -> str:
    """A property as a non-empty list of strings, else null."""
    path = f"$.properties.{prop}"
    return (
        f"case when json_type(entity, '{path}') = 'ARRAY' "
        f"and json_array_length(entity, '{path}') > 0 "
        f"and list_bool_and(list_transform(json_extract(entity, '{path}[*]'), lambda e: json_type(e) = 'VARCHAR')) "
        f"then json_extract_string(entity, '{path}[*]') end"
    )


def strict_string(member: str) -> str:
    return (
        f"case when json_type(entity, '$.{member}') = 'VARCHAR' "
        f"then json_extract_string(entity, '$.{member}') end"
    )


def parse_ts(x: str) -> str:
    """Date text to TIMESTAMP by the accepted forms; padded to ISO before casting."""
    date_only = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$"
    date_time = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}(:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

    def part(pattern: str, default: str) -> str:
        return f"lpad(coalesce(nullif(regexp_extract({x}, '{pattern}', 1), ''), '{default}'), 2, '0')"

    iso = (
        f"regexp_extract({x}, '^([0-9]{{4}})', 1) || '-' || {part('^[0-9]{4}-([0-9]{1,2})', '1')}"
        f" || '-' || {part('^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', '1')}"
        f" || ' ' || {part('[T ]([0-9]{1,2})', '0')}"
        f" || ':' || {part('[T ][0-9]{1,2}:([0-9]{1,2})', '0')}"
        f" || ':' || {part('[T ][0-9]{1,2}:[0-9]{1,2}:([0-9]{1,2})', '0')}"
        f" || coalesce(substr(regexp_extract({x}, '[T ][0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}(\\.[0-9]+)', 1), 1, 7), '')"
    )
    return (
        f"(case when regexp_matches({x}, '{date_only}') or regexp_matches({x}, '{date_time}') "
        f"then try_cast({iso} as timestamp) end)"
    )


SANCTION_PROPS = {
    "ref": "entity", "issuers": "country", "authority": "authority", "program": "program",
    "reason": "reason", "sourceurl": "sourceUrl", "listingdate": "listingDate",
    "startdate": "startDate", "date": "date", "enddate": "endDate",
}

_sanction_cols = ",\n       ".join(f"{strict_list(p)} as {n}" for n, p in SANCTION_PROPS.items())

def facts_cte(store: str = "entity_store", suffix: str = "", opening: bool = True) -> str:
    """The shared CTEs over a store relation with ``id, dataset, entity``.

    ``suffix`` is appended to every CTE name so two stores can be compared in
    one statement; ``opening`` controls the leading ``with``.
    """
    n = lambda name: name + suffix
    lead = "with " if opening else ""
    return f"""
{lead}{n('docs')} as (
  select id, dataset, entity,
         {strict_string('schema')} as schema,
         {strict_string('caption')} as caption
  from {store}
  where json_valid(entity) and json_type(entity) = 'OBJECT'
),
{n('sanction_lists')} as (
  select id as sanction_id, dataset,
       {_sanction_cols}
  from {n('docs')} where schema = 'Sanction'
),
{n('sanctions')} as (
  select *,
         {parse_ts("coalesce(list_min(listingdate), list_min(startdate), list_min(date))")} as start,
         {parse_ts("list_max(enddate)")} as "end"
  from {n('sanction_lists')}
),
{n('targets')} as (
  select id as entity_id, schema, caption as name, {strict_list('country')} as countries from {n('docs')}
),
{n('joined')} as (
  select s.sanction_id, t.entity_id, t.schema, t.name, t.countries, s.issuers[1] as origin,
         s.authority, s.program, s.reason, s.sourceurl, s.start, s."end", s.dataset
  from {n('sanctions')} s join {n('targets')} t on s.ref[1] = t.entity_id
),
{n('scoped')} as (
  select * from {n('joined')}
  where start is not null and start < timestamp '2024-01-20 00:00:00'
    and ("end" is null or "end" > timestamp '2024-01-20 00:00:00')
    and coalesce(list_contains(countries, 'ru'), false)
    and start > timestamp '2014-01-01 00:00:00'
)
"""


FACTS_CTE = facts_cte()

SCOPED_FACTS_SQL = FACTS_CTE + """
select sanction_id, entity_id, schema, name, countries, origin, authority, program, reason,
       sourceurl, start, "end"
from scoped
"""

MONTHLY_TIMELINE_SQL = FACTS_CTE + """,
counts as (
  select date_trunc('month', start)::date as m, count(*) as n from scoped group by 1
),
months as (
  select unnest(generate_series((select min(m) from counts), (select max(m) from counts), interval 1 month))::date as m
)
select last_day(months.m) as start, coalesce(counts.n, 0)::bigint as sanction_id
from months left join counts on months.m = counts.m
order by 1
"""

CUMULATIVE_MONTHLY_TIMELINE_SQL = FACTS_CTE + """,
counts as (select date_trunc('month', start)::date as m, count(*) as n from scoped group by 1),
months as (
  select unnest(generate_series((select min(m) from counts), (select max(m) from counts), interval 1 month))::date as m
),
filled as (select months.m, coalesce(counts.n, 0)::bigint as n from months left join counts on months.m = counts.m)
select last_day(m) as start, n, (sum(n) over (order by m rows between unbounded preceding and current row))::bigint as cumulative
from filled order by 1
"""

MONTHLY_TIMELINE_BY_ORIGIN_SQL = FACTS_CTE + """,
counts as (
  select origin, date_trunc('month', start)::date as m, count(*) as n from scoped where origin is not null group by 1, 2
),
bounds as (select origin, min(m) as lo, max(m) as hi from counts group by 1),
months as (select origin, unnest(generate_series(lo, hi, interval 1 month))::date as m from bounds)
select months.origin, last_day(months.m) as month_end, coalesce(counts.n, 0)::bigint as n
from months left join counts on months.origin = counts.origin and months.m = counts.m
"""


def daily_counts_sql(key: str) -> str:
    return FACTS_CTE + f""",
counts as (
  select {key} as k, start::date as d, count(*) as n from scoped
  where start > timestamp '2022-02-21 00:00:00' and {key} is not null group by 1, 2
),
bounds as (select k, min(d) as lo, max(d) as hi from counts group by 1),
days as (select k, unnest(generate_series(lo, hi, interval 1 day))::date as d from bounds)
select days.k as {key}, days.d as day, coalesce(counts.n, 0)::bigint as n
from days left join counts on days.k = counts.k and days.d = counts.d
"""


DAILY_COUNTS_BY_SCHEMA_SQL = daily_counts_sql("schema")
DAILY_COUNTS_BY_ORIGIN_SQL = daily_counts_sql("origin")

MONTHLY_DELISTINGS_SQL = FACTS_CTE + """,
ended as (
  select * from joined
  where coalesce(list_contains(countries, 'ru'), false) and start > timestamp '2014-01-01 00:00:00'
    and "end" is not null and "end" <= timestamp '2024-01-20 00:00:00' and start < "end"
),
counts as (select date_trunc('month', "end")::date as m, count(*) as n from ended group by 1),
months as (
  select unnest(generate_series((select min(m) from counts), (select max(m) from counts), interval 1 month))::date as m
)
select last_day(months.m) as month_end, coalesce(counts.n, 0)::bigint as ended
from months left join counts on months.m = counts.m
"""

PERIOD_SUMMARY_SQL = FACTS_CTE + """,
flagged as (
  select *, (start < timestamp '2022-02-22 00:00:00')::int as old,
         (start > timestamp '2022-02-21 00:00:00')::int as recent, 1 as "all" from scoped
)
select 'total' as dimension, 'sanctions' as key, coalesce(sum(old), 0)::bigint, coalesce(sum(recent), 0)::bigint, count(*)::bigint from flagged
union all
select 'total', 'entities', count(distinct case when old = 1 then entity_id end)::bigint,
       count(distinct case when recent = 1 then entity_id end)::bigint, count(distinct entity_id)::bigint from flagged
union all
select 'origin', origin, sum(old)::bigint, sum(recent)::bigint, count(*)::bigint from flagged where origin is not null group by origin
union all
select 'schema', schema, sum(old)::bigint, sum(recent)::bigint, count(*)::bigint from flagged where schema is not null group by schema
"""

RECENT_BY_TYPE_SQL = FACTS_CTE + """,
recent as (
  select start::date as day, case when schema in ('Person', 'Company') then schema else 'Other' end as bucket
  from scoped where start > timestamp '2022-02-21 00:00:00'
)
select day as start, count(*) filter (where bucket = 'Company')::bigint as Company,
       count(*) filter (where bucket = 'Other')::bigint as Other,
       count(*) filter (where bucket = 'Person')::bigint as Person
from recent group by day order by day desc limit 10
"""

FUNNEL_COUNTS_SQL = FACTS_CTE + """,
flags as (
  select start is not null and start < timestamp '2024-01-20 00:00:00'
           and ("end" is null or "end" > timestamp '2024-01-20 00:00:00') as active,
         coalesce(list_contains(countries, 'ru'), false) and start > timestamp '2014-01-01 00:00:00' as aimed,
         start > timestamp '2022-02-21 00:00:00' as rec
  from joined
)
select 'joined' as stage, count(*)::bigint as rows from flags
union all select 'active', count(*) filter (where active)::bigint from flags
union all select 'scoped', count(*) filter (where active and aimed)::bigint from flags
union all select 'recent', count(*) filter (where active and aimed and rec)::bigint from flags
"""

SANCTION_INTERVALS_SQL = FACTS_CTE + """
select sanction_id, dataset, start, "end",
       coalesce(start is not null and start < timestamp '2024-01-20 00:00:00'
                and ("end" is null or "end" > timestamp '2024-01-20 00:00:00'), false) as active
from sanctions
"""

TARGET_PROFILES_SQL = FACTS_CTE + """
select entity_id, count(*)::bigint as facts, count(distinct sanction_id)::bigint as sanctions,
       min(start) as first_start, max(start) as last_start,
       coalesce(list_sort(list_distinct(list(origin) filter (where origin is not null))), []::varchar[]) as issuers,
       count(*) filter (where start > timestamp '2022-02-21 00:00:00')::bigint as recent
from scoped group by entity_id
"""

FACTS_PER_TARGET_HISTOGRAM_SQL = FACTS_CTE + """
select facts, count(*)::bigint as targets from (select entity_id, count(*)::bigint as facts from scoped group by 1) group by 1
"""

ISSUER_CO_LISTING_SQL = FACTS_CTE + """,
pairs as (select distinct entity_id, origin from scoped where origin is not null)
select a.origin as issuer_a, b.origin as issuer_b, count(*)::bigint as targets
from pairs a join pairs b on a.entity_id = b.entity_id and a.origin < b.origin
group by 1, 2
"""

NEW_TARGETS_BY_ISSUER_MONTH_SQL = FACTS_CTE + """,
firsts as (select origin, entity_id, min(start) as s from scoped where origin is not null group by 1, 2)
select origin, last_day(s::date) as month_end, count(*)::bigint as targets from firsts group by 1, 2
"""

PROGRAM_COUNTS_SQL = FACTS_CTE + """,
memberships as (
  select unnest(case when program is null then [null::varchar] else list_distinct(program) end) as program, entity_id, start
  from scoped
)
select program, count(*)::bigint as facts, count(*) filter (where start > timestamp '2022-02-21 00:00:00')::bigint as recent,
       count(distinct entity_id)::bigint as targets
from memberships group by 1
"""

DATASET_COVERAGE_SQL = FACTS_CTE + """
select dataset, case when schema in ('Person', 'Company') then schema else 'Other' end as category,
       count(*)::bigint as facts, count(distinct sanction_id)::bigint as sanctions
from scoped group by 1, 2
"""

_IN_FORCE_ANY_COUNTRY = """
in_force as (
  select * from joined
  where start is not null and start < timestamp '2024-01-20 00:00:00'
    and ("end" is null or "end" > timestamp '2024-01-20 00:00:00') and start > timestamp '2014-01-01 00:00:00'
),
per_code as (select *, unnest(list_distinct(countries)) as country from in_force where countries is not null)
"""

SCOPE_BY_COUNTRY_SQL = FACTS_CTE + "," + _IN_FORCE_ANY_COUNTRY + """
select country, count(*)::bigint as facts, count(distinct entity_id)::bigint as targets,
       count(*) filter (where start > timestamp '2022-02-21 00:00:00')::bigint as recent
from per_code group by 1
"""

ISSUER_BY_TARGET_COUNTRY_SQL = FACTS_CTE + "," + _IN_FORCE_ANY_COUNTRY + """
select origin, country, count(*)::bigint as facts, count(distinct entity_id)::bigint as targets
from per_code group by 1, 2
"""

EXPIRING_SOON_SQL = FACTS_CTE + """
select distinct sanction_id, entity_id, name, origin, "end",
       floor(epoch_us("end" - timestamp '2024-01-20 00:00:00') / 86400000000)::int as days_left
from scoped where "end" > timestamp '2024-01-20 00:00:00' and "end" <= timestamp '2024-01-20 00:00:00' + interval 90 day
"""

IN_FORCE_DAILY_SERIES_SQL = FACTS_CTE + """,
pairs as (
  select * from joined where coalesce(list_contains(countries, 'ru'), false) and start > timestamp '2014-01-01 00:00:00'
),
days as (select unnest(generate_series(date '2014-01-02', date '2024-01-20', interval 1 day))::date as d)
select d as day,
       count(p.entity_id)::bigint as in_force,
       count(distinct p.entity_id)::bigint as targets
from days left join pairs p on p.start < d::timestamp and (p."end" is null or p."end" > d::timestamp)
group by d
"""
