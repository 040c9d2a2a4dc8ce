"""Reference SQL for the jobs in ``trendmark.jobs``, written for DuckDB.

Each constant states, independently of the Spark code, what one job returns
over the landed tables registered as views under their own names (with the
jobs' default parameters).  The tests run both and compare the results.
Shared steps are common table expressions combined with :func:`_with`.
"""

from __future__ import annotations

START = "DATE '2025-07-24'"
END = "DATE '2025-12-25'"
DAYS = 154
AS_OF = "DATE '2026-02-28'"


def _goal(b: str, x: str) -> str:
    return f"({b} * (1 - 0.015 * (({x})::double / 30.437::double)))"


def _with(*ctes: str) -> str:
    return "with " + ",\n".join(ctes) + "\n"


READINGS = """readings as (
  select subject_id, doc_id,
    case when regexp_full_match(trim(date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         then try_strptime(trim(date), '%Y-%m-%d')::date end as date,
    weight, bodyFat as body_fat, source,
    coalesce(try_cast(scraped_at as timestamp), try_cast(entryTime as timestamp)) as recorded_at,
    date as date_text
  from stored_readings
)"""

DAILY = """daily as (
  select subject_id, date,
    avg(case when isnan(weight) then null else weight end) as weight,
    avg(case when isnan(body_fat) then null else body_fat end) as body_fat
  from readings where date is not null group by subject_id, date
)"""

NEAREST = f"""nearest as (
  select subject_id, date as baseline_date, weight as start_weight from (
    select *, row_number() over (
      partition by subject_id order by abs(date - {START}), date) as rn
    from daily where weight is not null)
  where rn = 1
)"""

BASELINES = """baselines as (
  select coalesce(o.subject_id, n.subject_id) as subject_id,
    coalesce(o.start_weight, n.start_weight) as start_weight,
    o.subject_id is not null as from_override
  from start_overrides o full outer join nearest n on o.subject_id = n.subject_id
)"""

LATEST = """latest as (
  select subject_id, date, weight from (
    select *, row_number() over (partition by subject_id order by date desc) as rn
    from daily where weight is not null and not isnan(weight))
  where rn = 1
)"""

PROGRESS = f"""progress as (
  select b.subject_id, b.start_weight, l.weight as latest_weight,
    {_goal('b.start_weight', str(DAYS))} as goal_weight,
    b.start_weight - l.weight as loss,
    case when b.start_weight - {_goal('b.start_weight', str(DAYS))} <> 0
      then 100 * (b.start_weight - l.weight)
           / (b.start_weight - {_goal('b.start_weight', str(DAYS))}) end as pct_of_goal
  from baselines b left join latest l on b.subject_id = l.subject_id
)"""

PROGRESS_COLUMNS = """select subject_id, start_weight, latest_weight, goal_weight, loss, pct_of_goal,
  case when loss is not null and pct_of_goal is not null then printf('%.1f', round(loss, 6)) || ' kg ('
    || printf('%.1f', round(pct_of_goal, 6)) || '% of goal)' end as loss_label
from progress"""

TREND_POINTS = f"""trend_pts as (
  select subject_id, date, (date - {START})::int as x, weight from (
    select *, count(*) over (partition by subject_id) as n from daily
    where date between {START} and {END}
      and weight is not null and not isnan(weight) and abs(weight) < 'inf'::double)
  where n >= 3
)"""

LOWESS = """ranked as (
  select *, (row_number() over (partition by subject_id order by x) - 1)::int as point_no,
    count(*) over (partition by subject_id) as n
  from trend_pts
),
lw_params as (
  select *, least(n, greatest(2, floor(0.3 * n + 1e-10)))::int as k from ranked
),
lw_pairs as (
  select i.subject_id, i.point_no, i.date, i.weight as yi, i.k,
    j.weight as yj, (j.x - i.x)::double as d, abs(j.x - i.x)::double as dist
  from lw_params i join ranked j
    on i.subject_id = j.subject_id and abs(j.point_no - i.point_no) < i.k
),
lw_h as (
  select subject_id, point_no, max(dist) as h from (
    select *, row_number() over (partition by subject_id, point_no order by dist) as r
    from lw_pairs)
  where r <= k group by subject_id, point_no
),
lw_w as (
  select p.*, case when p.dist < h.h then pow(1 - pow(p.dist / h.h, 3), 3) else 0 end as wt
  from lw_pairs p join lw_h h on p.subject_id = h.subject_id and p.point_no = h.point_no
),
smooth as (
  select subject_id, point_no, any_value(date) as date, any_value(yi) as weight,
    case when count(*) filter (where wt > 1e-12) < 2 then any_value(yi)
      else (sum(wt * d * d) * sum(wt * yj) - sum(wt * d) * sum(wt * d * yj))
           / (sum(wt) * sum(wt * d * d) - sum(wt * d) * sum(wt * d)) end as smoothed
  from lw_w group by subject_id, point_no
)"""

LOWESS_PROJECTION = f"""lw_last as (
  select subject_id, n, (date - {START})::int as xl, smoothed as yl,
    (smoothed - ps) / ((date - pd)::double) as m
  from (
    select *, lag(smoothed) over w as ps, lag(date) over w as pd,
      count(*) over (partition by subject_id) as n
    from smooth window w as (partition by subject_id order by point_no))
  where point_no = n - 1
),
lowess_proj as (
  select subject_id, point_no, date, smoothed as value from smooth
  union all
  select subject_id, (n + i)::int as point_no,
    {START} + (xl + (i * ({DAYS} - xl)) // 29)::int as date,
    yl + m * i * ({DAYS} - xl) / 29.0 as value
  from lw_last cross join range(0, 30) t(i)
)"""

LINEAR = f"""lin_fit as (
  select subject_id, count(*) as n, min(date) as first_date,
    regr_slope(weight, x::double) as slope, regr_intercept(weight, x::double) as intercept
  from trend_pts group by subject_id
),
lin_proj as (
  select subject_id, 0 as point_no, first_date as date,
    intercept + slope * (first_date - {START})::double as value from lin_fit
  union all
  select subject_id, 1, {END}, intercept + slope * {DAYS}::double from lin_fit
)"""

GOAL_TRAJECTORY = f"""goal_traj as (
  select subject_id, x::int as point_no, {START} + x::int as date,
    {_goal('start_weight', 'x')} as value
  from baselines cross join range(0, {DAYS + 1}) t(x)
)"""

DECODED_SUMMARIES = """decoded as (
  select *,
    case when grams is null or grams = 0 then null
      else printf('%.2f', grams / 1000.0)::double end as weight
  from (
    select s.*, coalesce(parsed, false) as ok,
      case when json_type(wj) in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
        then wj::double end as grams,
      case when json_type(bj) in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
        then bj::double end as body_fat
    from (
      select *,
        case when json_valid(payload) then json_type(payload) = 'OBJECT' end as parsed,
        case when json_valid(payload) and json_type(payload) = 'OBJECT'
          then json_extract(payload, '$.totalAverage.weight') end as wj,
        case when json_valid(payload) and json_type(payload) = 'OBJECT'
          then json_extract(payload, '$.totalAverage.bodyFat') end as bj
      from daily_summaries) s)
)"""

PARSED_GROUPS = """groups_parsed as (
  select subject_id, arrival_seq, measured_at at time zone 'UTC' as measured_at,
    (measured_at at time zone 'UTC')::date as date,
    case when w.unit < 0 then w.value::double / pow(10, -w.unit)
      else w.value::double * pow(10, w.unit) end as weight,
    case when f.unit < 0 then f.value::double / pow(10, -f.unit)
      else f.value::double * pow(10, f.unit) end as body_fat
  from (
    select *,
      list_filter(measures, lambda m: m.type = 1)[-1] as w,
      list_filter(measures, lambda m: m.type = 6)[-1] as f
    from measure_groups)
)"""

CLEANED_MANUAL = """manual_clean as (
  select subject_id, arrival_seq, date,
    printf('%.2f', weight)::double as weight,
    case when body_fat is null or body_fat = 0 then null
      else printf('%.1f', body_fat)::double end as body_fat,
    case when not (weight between 30 and 200) then 'weight_out_of_range'
      when body_fat is not null and not (body_fat between 0 and 100)
        then 'body_fat_out_of_range' end as reject_reason
  from manual_entries
)"""

SUMMARY_WINDOWS = f"""summary_win as (
  select s.subject_id, 'summary' as feed, coalesce(c.last_date, DATE '2025-01-01') as start,
    {AS_OF} as "end"
  from (select distinct subject_id from daily_summaries) s
  left join sync_cursors c on c.subject_id = s.subject_id and c.feed = 'summary'
)"""

GROUP_WINDOWS = f"""group_win as (
  select g.subject_id, 'group' as feed,
    coalesce(c.last_date, {AS_OF} - 300) as start, {AS_OF} as "end"
  from (select distinct subject_id from measure_groups) g
  left join sync_cursors c on c.subject_id = g.subject_id and c.feed = 'group'
)"""

QUARANTINE = """quarantine as (
  select subject_id, arrival_seq, date,
    case when error like '%No data%' or error like '%404%' then 'no_data' else 'error' end
      as reason,
    error as message
  from decoded where error is not null or not ok
)"""

ORIGIN = """case when source = 'summary' then 'summary'
  when source is null and regexp_matches(doc_id, '_[0-9]+$') then 'manual'
  when regexp_full_match(doc_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then 'group' end"""


def _summary_sync(window_cte: str) -> str:
    return _with(READINGS, DECODED_SUMMARIES, window_cte) + """,
inside as (
  select d.* from decoded d join win w on d.subject_id = w.subject_id
  where d.date between w.start and w."end"
),
weighed as (
  select distinct subject_id, arrival_seq, date, weight, body_fat from inside
  where error is null and ok and weight is not null
),
firsts as (
  select subject_id, arrival_seq, date, weight, body_fat from (
    select *, row_number() over (partition by subject_id, date, weight order by arrival_seq) rn
    from weighed) where rn = 1
),
fresh as (
  select f.* from firsts f where not exists (
    select 1 from readings r where r.subject_id = f.subject_id and r.date_text = strftime(f.date, '%Y-%m-%d')
      and r.weight = f.weight)
),
counts as (
  select subject_id, date_text, count(*) as stored from readings group by all
)
select f.subject_id,
  strftime(f.date, '%Y-%m-%d') || '_' || (coalesce(c.stored, 0)
    + row_number() over (partition by f.subject_id, f.date order by f.arrival_seq))::varchar
    as doc_id,
  f.date, f.weight, f.body_fat, 'summary' as source
from fresh f left join counts c
  on c.subject_id = f.subject_id and c.date_text = strftime(f.date, '%Y-%m-%d')
"""


SCAN_READINGS = _with(READINGS) + """select subject_id, doc_id, date, weight, body_fat, source,
  recorded_at from readings"""

PARSE_DAILY_SUMMARIES = _with(DECODED_SUMMARIES) + """select subject_id, arrival_seq, date,
  weight, body_fat from decoded where error is null and ok"""

PARSE_MEASURE_GROUPS = _with(PARSED_GROUPS) + "select * from groups_parsed"

CLEAN_MANUAL_ENTRIES = _with(CLEANED_MANUAL) + "select * from manual_clean"

QUARANTINE_PAYLOADS = _with(DECODED_SUMMARIES, QUARANTINE) + "select * from quarantine"

DROP_MISSING_WEIGHT = _with(READINGS) + """select subject_id, doc_id, date, weight, body_fat,
  source, recorded_at from readings where weight is not null and not isnan(weight)"""

UNION_FEEDS = _with(DECODED_SUMMARIES, PARSED_GROUPS, CLEANED_MANUAL) + """
select subject_id, 'summary' as feed, arrival_seq, date, weight, body_fat,
  null::timestamp as measured_at
from decoded where error is null and ok and weight is not null
union all
select subject_id, 'group', arrival_seq, date, weight, body_fat, measured_at
from groups_parsed where weight is not null and not isnan(weight)
union all
select subject_id, 'manual', arrival_seq, date, weight, body_fat, null
from manual_clean where reject_reason is null and not isnan(weight)"""

SYNC_WINDOWS = _with(SUMMARY_WINDOWS, GROUP_WINDOWS) + """select * from summary_win
union all select * from group_win"""

EXPAND_SYNC_DAYS = _with(SUMMARY_WINDOWS) + """select subject_id, unnest(
  generate_series(start, "end", interval 1 day))::date as date
from summary_win where start <= "end\""""

FILTER_SINCE_CURSOR = _with(GROUP_WINDOWS) + """select m.subject_id, m.arrival_seq,
  m.measured_at at time zone 'UTC' as measured_at, m.measures
from measure_groups m join group_win w on m.subject_id = w.subject_id
where (m.measured_at at time zone 'UTC')::date between w.start and w."end\""""

DEDUPE_NEW_READINGS = _with(READINGS, DECODED_SUMMARIES) + """,
firsts as (
  select subject_id, arrival_seq, date, weight, body_fat from (
    select *, row_number() over (partition by subject_id, date, weight order by arrival_seq) rn
    from decoded where error is null and ok and weight is not null) where rn = 1
)
select f.* from firsts f where not exists (
  select 1 from readings r where r.subject_id = f.subject_id and r.date = f.date
    and r.weight = f.weight)"""

ASSIGN_READING_IDS = _with(CLEANED_MANUAL) + """,
counts as (select subject_id, date as date_text, count(*) as stored
  from stored_readings group by all)
select m.subject_id, m.arrival_seq, m.date,
  strftime(m.date, '%Y-%m-%d') || '_' || (coalesce(c.stored, 0)
    + row_number() over (partition by m.subject_id, m.date order by m.arrival_seq))::varchar
    as doc_id
from manual_clean m left join counts c
  on c.subject_id = m.subject_id and c.date_text = strftime(m.date, '%Y-%m-%d')
where m.reject_reason is null"""

LAST_WRITE_WINS = _with(PARSED_GROUPS) + """select subject_id, date, arrival_seq, weight, body_fat
from (select *, row_number() over (partition by subject_id, date order by arrival_seq desc) rn
  from groups_parsed where weight is not null) where rn = 1"""

ADVANCE_CURSORS = _with(
    DECODED_SUMMARIES, PARSED_GROUPS, SUMMARY_WINDOWS, GROUP_WINDOWS
) + """,
taken as (
  select d.subject_id, 'summary' as feed, max(d.date) as taken
  from decoded d join summary_win w on d.subject_id = w.subject_id
  where d.error is null and d.ok and d.weight is not null and d.date between w.start and w."end"
  group by all
  union all
  select g.subject_id, 'group', max(g.date)
  from groups_parsed g join group_win w on g.subject_id = w.subject_id
  where g.weight is not null and g.date between w.start and w."end"
  group by all
)
select coalesce(c.subject_id, t.subject_id) as subject_id, coalesce(c.feed, t.feed) as feed,
  greatest(c.last_date, t.taken) as last_date
from sync_cursors c full outer join taken t on c.subject_id = t.subject_id and c.feed = t.feed"""

SUMMARY_FEED_SYNC = _summary_sync(SUMMARY_WINDOWS + ",\nwin as (select * from summary_win)")

SUMMARY_BACKFILL = _summary_sync(
    f"""win as (select distinct subject_id, {START} as start, {END} as "end"
  from daily_summaries)"""
)

GROUP_FEED_SYNC = _with(PARSED_GROUPS, GROUP_WINDOWS) + """select subject_id,
  strftime(date, '%Y-%m-%d') as doc_id, date, weight, body_fat, null::varchar as source
from (
  select g.*, row_number() over (partition by g.subject_id, g.date order by g.arrival_seq desc) rn
  from groups_parsed g join group_win w on g.subject_id = w.subject_id
  where g.weight is not null and g.date between w.start and w."end")
where rn = 1"""

MANUAL_ENTRY_SYNC = _with(CLEANED_MANUAL) + """,
counts as (select subject_id, date as date_text, count(*) as stored
  from stored_readings group by all)
select m.subject_id, m.arrival_seq,
  strftime(m.date, '%Y-%m-%d') || '_' || (coalesce(c.stored, 0)
    + row_number() over (partition by m.subject_id, m.date order by m.arrival_seq))::varchar
    as doc_id,
  m.date, m.weight, m.body_fat
from manual_clean m left join counts c
  on c.subject_id = m.subject_id and c.date_text = strftime(m.date, '%Y-%m-%d')
where m.reject_reason is null"""

DAILY_MEAN = _with(READINGS, DAILY) + "select * from daily"

FILTER_DATE_RANGE = _with(READINGS, DAILY) + f"""select * from daily
where date between {START} and {END}"""

FILTER_VIEW = _with(READINGS, DAILY) + f"""select * from daily
where date between {AS_OF} - 30 and {AS_OF} + 10"""

WINDOW_EXTREMA = _with(READINGS, DAILY) + f"""select subject_id, min(weight) as min_weight,
  max(weight) as max_weight, count(*) as days
from daily where date between {START} and {END} and weight is not null group by subject_id"""

LATEST_READING = _with(READINGS, DAILY, LATEST) + "select * from latest"

NEAREST_BASELINE = _with(READINGS, DAILY, NEAREST) + "select * from nearest"

RESOLVE_BASELINES = _with(READINGS, DAILY, NEAREST, BASELINES) + "select * from baselines"

GOAL_TRAJECTORY_SQL = _with(READINGS, DAILY, NEAREST, BASELINES, GOAL_TRAJECTORY) + """select *
from goal_traj"""

GOAL_TARGET = _with(READINGS, DAILY, NEAREST, BASELINES) + f"""select subject_id, start_weight,
  {_goal('start_weight', str(DAYS))} as goal_weight from baselines"""

PROGRESS_STATS = _with(READINGS, DAILY, NEAREST, BASELINES, LATEST, PROGRESS) + PROGRESS_COLUMNS

GOAL_GAP_SERIES = _with(READINGS, DAILY, NEAREST, BASELINES) + f""",
gaps as (
  select d.subject_id, d.date, d.weight,
    {_goal('b.start_weight', f'd.date - {START}')} as goal
  from daily d join baselines b on d.subject_id = b.subject_id
  where d.date between {START} and {END} and d.weight is not null
)
select *, weight - goal as gap, weight - goal <= 0 as on_track from gaps"""

TREND_INPUT = _with(READINGS, DAILY, TREND_POINTS) + "select * from trend_pts"

LINEAR_FIT = _with(READINGS, DAILY, TREND_POINTS, LINEAR) + "select * from lin_fit"

LINEAR_PROJECTION = _with(READINGS, DAILY, TREND_POINTS, LINEAR) + "select * from lin_proj"

LOWESS_SMOOTH = _with(READINGS, DAILY, TREND_POINTS, LOWESS) + "select * from smooth"

LOWESS_PROJECTION_SQL = _with(
    READINGS, DAILY, TREND_POINTS, LOWESS, LOWESS_PROJECTION
) + "select * from lowess_proj"

PROJECTED_OUTCOME = _with(
    READINGS, DAILY, NEAREST, BASELINES, TREND_POINTS, LINEAR, LOWESS, LOWESS_PROJECTION
) + f""",
ends as (
  select l.subject_id, l.value as linear_end,
    (select arg_max(p.value, p.point_no) from lowess_proj p where p.subject_id = l.subject_id)
      as lowess_end
  from lin_proj l where l.point_no = 1
)
select e.subject_id, e.linear_end, e.lowess_end,
  {_goal('b.start_weight', str(DAYS))} as goal_weight,
  e.linear_end - {_goal('b.start_weight', str(DAYS))} as linear_short,
  e.lowess_end - {_goal('b.start_weight', str(DAYS))} as lowess_short
from ends e left join baselines b on e.subject_id = b.subject_id"""

GOAL_CROSSING_FORECAST = _with(
    READINGS, DAILY, NEAREST, BASELINES, TREND_POINTS, LOWESS, LOWESS_PROJECTION
) + f""",
pts as (
  select p.*, {_goal('b.start_weight', f'p.date - {START}')} as goal
  from lowess_proj p join baselines b on p.subject_id = b.subject_id
)
select s.subject_id, c.date as crossing_date, c.value
from (select distinct subject_id from pts) s
left join (
  select subject_id, date, value from (
    select *, row_number() over (partition by subject_id order by point_no) rn
    from pts where value <= goal) where rn = 1) c
  on s.subject_id = c.subject_id"""

SERIES_TABLE = _with(
    READINGS, DAILY, NEAREST, BASELINES, TREND_POINTS, LOWESS, LOWESS_PROJECTION, GOAL_TRAJECTORY
) + f"""select subject_id, 'observed' as series,
  (row_number() over (partition by subject_id order by date) - 1)::int as point_no,
  date, weight as value from daily
union all
select subject_id, 'goal', point_no, date, value from goal_traj
union all
select subject_id, 'trend', point_no, date, value from lowess_proj
union all
select p.subject_id, 'goal_level', p.point_no, p.date, {_goal('b.start_weight', str(DAYS))}
from lowess_proj p join baselines b on p.subject_id = b.subject_id"""

ALIGNED_RANGES = _with(READINGS, DAILY, NEAREST, BASELINES) + f""",
params as (
  select least(greatest(({AS_OF} - 30) - {START}, 0), {DAYS}) as xlo,
    least(greatest(({AS_OF} + 10) - {START}, 0), {DAYS}) as xhi
),
ext as (
  select subject_id, min(weight) as mn, max(weight) as mx from daily
  where date between {AS_OF} - 30 and {AS_OF} + 10 and weight is not null group by subject_id
),
lead as (
  select p.lead_id, p.follower_id, bl.start_weight as bl, bf.start_weight as bf,
    {_goal('bl.start_weight', 'xlo')} as gs, {_goal('bl.start_weight', 'xhi')} as ge,
    e.mn, e.mx
  from (select distinct lead_id, follower_id from subject_pairs) p
  join baselines bl on bl.subject_id = p.lead_id
  join baselines bf on bf.subject_id = p.follower_id
  cross join params
  left join ext e on e.subject_id = p.lead_id
),
ranges as (
  select lead_id, follower_id, bl, bf,
    case when mn is not null then least(mn, ge) - 1 else least(gs, ge) - 1 end as lead_min,
    case when mn is not null then mx + 1 else greatest(gs, ge) + 1 end as lead_max
  from lead
)
select lead_id, follower_id, lead_min, lead_max,
  lead_min * (bf / nullif(bl, 0)) as follower_min, lead_max * (bf / nullif(bl, 0)) as follower_max
from ranges"""

SUBJECT_COVERAGE = _with(READINGS, DAILY, NEAREST, BASELINES) + """,
per as (
  select s.subject_id,
    case when f.first_date is null then 'no_data'
      when b.subject_id is null then 'no_baseline' else 'ok' end as status,
    f.first_date
  from subjects s
  left join (select subject_id, min(date) as first_date from daily group by all) f
    on f.subject_id = s.subject_id
  left join baselines b on b.subject_id = s.subject_id
)
select * from per
union all
select null, case when bool_or(status = 'ok') then 'ok' else 'no_data' end, min(first_date)
from per"""

CHALLENGE_STANDINGS = _with(
    READINGS, DAILY, NEAREST, BASELINES, LATEST, PROGRESS
) + """select subject_id, pct_of_goal,
  (rank() over (order by round(pct_of_goal, 6) desc))::int as rank
from progress where pct_of_goal is not null"""

PAIR_HEAD_TO_HEAD = _with(READINGS, DAILY, NEAREST, BASELINES, LATEST, PROGRESS) + """
select p.lead_id, p.follower_id, l.pct_of_goal as lead_pct, f.pct_of_goal as follower_pct,
  case when round(l.pct_of_goal, 6) > round(f.pct_of_goal, 6) then 'lead'
    when round(l.pct_of_goal, 6) < round(f.pct_of_goal, 6) then 'follower'
    when round(l.pct_of_goal, 6) = round(f.pct_of_goal, 6) then 'tie' end as leader
from (select distinct lead_id, follower_id from subject_pairs) p
left join progress l on l.subject_id = p.lead_id
left join progress f on f.subject_id = p.follower_id"""

CURSOR_LAG_REPORT = _with(DECODED_SUMMARIES, QUARANTINE) + f"""
select c.subject_id, c.feed, c.last_date, ({AS_OF} - c.last_date)::int as lag_days,
  case when c.feed = 'summary' then (
    select count(distinct q.date) from quarantine q
    where q.subject_id = c.subject_id and q.date > c.last_date and q.date <= {AS_OF})
  else 0 end as failed_days
from sync_cursors c"""

UNRECOVERED_FAILED_DAYS = _with(DECODED_SUMMARIES, QUARANTINE) + """,
fetches as (
  select d.subject_id, d.date, d.arrival_seq, any_value(q.reason) as reason
  from decoded d left join quarantine q using (arrival_seq)
  group by all)
select f.subject_id, f.date, count(reason) as failed_fetches, arg_max(coalesce(reason, ''), arrival_seq) as reason,
  count(*) > count(reason) as fetched_before,
  f.date < coalesce(any_value(c.last_date), date '2025-01-01') as behind_cursor
from fetches f left join sync_cursors c on c.subject_id = f.subject_id and c.feed = 'summary'
group by f.subject_id, f.date
having arg_max(coalesce(reason, ''), arrival_seq) != ''"""

FEED_FRESHNESS = _with(READINGS) + f"""select subject_id, {ORIGIN} as origin, count(*) as docs,
  min(case when date is not null and weight is not null and not isnan(weight) then date end)
    as first_date,
  max(case when date is not null and weight is not null and not isnan(weight) then date end)
    as last_date
from readings group by all"""

DAILY_READING_SPREAD = _with(READINGS) + """select subject_id, date, count(*) as docs,
  min(weight) as min_weight, max(weight) as max_weight, max(weight) - min(weight) as spread
from readings where date is not null and weight is not null and not isnan(weight)
group by all having count(*) >= 2"""

SOURCE_OVERLAP_DAYS = _with(READINGS) + f"""select subject_id, date,
  list_sort(list(distinct {ORIGIN}) filter (where ({ORIGIN}) is not null)) as origins,
  count(*) as docs
from readings where date is not null group by all
having count(distinct {ORIGIN}) >= 2"""

DAILY_ACTIVE_SUBJECTS = _with(READINGS) + """select date, count(distinct subject_id) as subjects,
  count(*) as readings
from readings where date is not null and weight is not null and not isnan(weight)
group by date"""

FEED_HEALTH = _with(DECODED_SUMMARIES, PARSED_GROUPS, CLEANED_MANUAL) + """,
flags as (
  select subject_id, 'summary' as feed, date,
    error is null and ok and weight is not null as weighed,
    (error is not null or not ok)
      and coalesce(error like '%No data%' or error like '%404%', false) as no_data,
    (error is not null or not ok)
      and not coalesce(error like '%No data%' or error like '%404%', false) as err,
    false as rejected
  from decoded
  union all
  select subject_id, 'group', date, weight is not null, false, false, false from groups_parsed
  union all
  select subject_id, 'manual', date, reject_reason is null, false, false,
    reject_reason is not null
  from manual_clean
)
select subject_id, feed, count(*) as rows, sum(weighed::bigint) as weighed,
  sum(no_data::bigint) as failed_no_data, sum(err::bigint) as failed_error,
  sum(rejected::bigint) as rejected, min(date) as first_date, max(date) as last_date
from flags group by subject_id, feed"""

WEEKLY_PROGRESS = _with(READINGS, DAILY, NEAREST, BASELINES) + f""",
weeks as (
  select subject_id, date_trunc('week', date)::date as week_start, count(*) as days,
    avg(weight) as mean_weight
  from daily
  where date between {START} and {END} and weight is not null and not isnan(weight)
  group by all
)
select w.subject_id, w.week_start, w.days, w.mean_weight,
  {_goal('b.start_weight', f"least(greatest((w.week_start + 6) - {START}, 0), {DAYS})")}
    as goal_weight,
  w.mean_weight - p.mean_weight as change
from weeks w
left join weeks p on p.subject_id = w.subject_id and p.week_start = w.week_start - 7
left join baselines b on b.subject_id = w.subject_id"""

# Job name -> reference SQL.
COMPETITION_RESULTS = _with(READINGS, DAILY) + """,
entered as (
  select m.challenge_id, m.subject_id, max(m.start_weight) as agreed, any_value(c.start_date) as s,
    any_value(c.end_date) as e, any_value(c.monthly_rate) as rate
  from challenge_members m join challenges c on m.challenge_id = c.challenge_id
  where c.start_date <= c.end_date group by m.challenge_id, m.subject_id
),
weights as (
  select *, coalesce(agreed, (select arg_min(weight, (abs(date - s), date)) from daily d
      where d.subject_id = n.subject_id and weight is not null)) as start_weight,
    (select arg_max(weight, date) from daily d where d.subject_id = n.subject_id
      and weight is not null and date between s and e) as final_weight
  from entered n
),
goals as (
  select *, start_weight * (1 - rate * ((e - s)::double / 30.437::double)) as goal_weight from weights
),
scored as (
  select *, case when start_weight <> goal_weight
    then 100 * (start_weight - final_weight) / (start_weight - goal_weight) end as pct_of_goal
  from goals
)
select challenge_id, subject_id, start_weight, final_weight, goal_weight, pct_of_goal,
  case when pct_of_goal is not null then (rank() over (
    partition by challenge_id order by round(pct_of_goal, 6) desc nulls last))::int end as place
from scored"""

TREND_BACKTEST = _with(
    READINGS, DAILY, TREND_POINTS.replace("trend_pts as", "all_pts as", 1), f"""trend_pts as (
  select a.subject_id || '/' || cutoff as subject_id, a.date, a.x, a.weight
  from all_pts a cross join (values (28), (56), (84), (112), (140)) c(cutoff) where a.x <= cutoff
)""", LOWESS, LINEAR, f"""targets as (
  select subject_id || '/' || cutoff as subject_id, cutoff, arg_max(weight, x) as weight, max(x) as x
  from all_pts cross join (values (28), (56), (84), (112), (140)) c(cutoff)
  where x > cutoff group by all_pts.subject_id, cutoff
),
ends as (
  select *, (date - {START})::int as x, lag(smoothed) over w as ps, (date - lag(date) over w)::int as step,
    row_number() over (partition by subject_id order by point_no desc) as back
  from smooth window w as (partition by subject_id order by point_no)
),
errors as (
  select cutoff, 'linear' as trend, intercept + slope * t.x - t.weight as error
  from lin_fit l join targets t on l.subject_id = t.subject_id where l.n >= 3
  union all
  select cutoff, 'lowess', s.smoothed + (s.smoothed - s.ps) / s.step * (t.x - s.x) - t.weight
  from ends s join targets t on s.subject_id = t.subject_id where back = 1 and point_no >= 2
)""") + f"""select {START} + cutoff as cutoff, trend, count(*) as subjects, avg(error) as mean_error,
  avg(abs(error)) as mean_abs_error from errors group by cutoff, trend"""

IMPLAUSIBLE_ENTRIES = _with(READINGS, DAILY, CLEANED_MANUAL) + """,
usual as (
  select m.*, (select median(weight) from daily d where d.subject_id = m.subject_id and isfinite(weight)
    and d.date between m.date - 30 and m.date + 30) as usual_weight
  from manual_clean m where reject_reason is null
)
select subject_id, arrival_seq, date, weight, usual_weight,
  abs(weight * 0.45359237::double - usual_weight) <= 0.1::double * usual_weight as in_pounds
from usual where abs(weight - usual_weight) > 0.1::double * usual_weight"""

REPAIR_STORED_DATES = _with(READINGS) + """select subject_id, doc_id, date_text as old_date,
  coalesce(date, case when regexp_full_match(doc_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}(_[0-9]+)?')
    then try_strptime(doc_id[:10], '%Y-%m-%d')::date end) as new_date
from readings where date_text is null or date is null or date_text <> strftime(date, '%Y-%m-%d')"""

BODY_COMPOSITION_CHANGE = _with(READINGS, DAILY) + f""",
masses as (
  select subject_id, date, weight, weight * body_fat / 100 as fat, weight - weight * body_fat / 100 as lean
  from daily where date between {START} and {END} and isfinite(weight) and isfinite(body_fat)
)
select subject_id, min(date) as first_date, max(date) as last_date,
  arg_max(weight, date) - arg_min(weight, date) as weight_change,
  arg_max(fat, date) - arg_min(fat, date) as fat_change,
  arg_max(lean, date) - arg_min(lean, date) as lean_change
from masses group by subject_id having count(*) >= 2"""

CALIBRATED_DAILY_SERIES = _with(READINGS) + f""",
weighed as (
  select subject_id, date, weight, coalesce({ORIGIN}, '') as origin
  from readings where date is not null and isfinite(weight)
),
origin_days as (
  select subject_id, date, origin, avg(weight) as day_weight from weighed group by all
),
main as (
  select distinct on (subject_id) subject_id, origin from origin_days
  group by subject_id, origin order by subject_id, count(*) desc, origin
),
offsets as (
  select o.subject_id, o.origin, avg(o.day_weight - m.day_weight) as apart
  from origin_days o join main using (subject_id)
  join origin_days m on m.subject_id = o.subject_id and m.date = o.date and m.origin = main.origin
  where o.origin <> main.origin group by o.subject_id, o.origin having count(*) >= 3
)
select w.subject_id, w.date, avg(w.weight) as raw_weight, avg(w.weight - coalesce(o.apart, 0)) as weight
from weighed w left join offsets o on w.subject_id = o.subject_id and w.origin = o.origin
group by w.subject_id, w.date"""

DUEL_HISTORY = _with(READINGS, DAILY, NEAREST, BASELINES) + f""",
days as (select {START} + x::int as day from range(0, {DAYS + 1}) t(x)),
latest_by_day as (
  select b.subject_id, day, start_weight as b, (select arg_max(weight, date) from daily d
    where d.subject_id = b.subject_id and date <= day and weight is not null and not isnan(weight)) as w
  from baselines b cross join days
),
standings as (
  select subject_id, day, round(100 * (b - w) / (b - {_goal('b', str(DAYS))}), 6) as pct
  from latest_by_day where w is not null and b - {_goal('b', str(DAYS))} <> 0
),
compared as (
  select lead_id, follower_id, l.day, case when l.pct > f.pct then 1 when l.pct < f.pct then -1 else 0 end as ahead
  from (select distinct lead_id, follower_id from subject_pairs)
  join standings l on l.subject_id = lead_id join standings f on f.subject_id = follower_id and f.day = l.day
),
turns as (
  select *, lag(ahead) over (partition by lead_id, follower_id order by day) <> ahead as turned
  from compared where ahead <> 0
),
pairs as (select distinct lead_id, follower_id from subject_pairs)
select lead_id, follower_id,
  (select count(*) from compared c where c.lead_id = p.lead_id and c.follower_id = p.follower_id and ahead = 1)::int as lead_days,
  (select count(*) from compared c where c.lead_id = p.lead_id and c.follower_id = p.follower_id and ahead = -1)::int as follower_days,
  (select count(*) from compared c where c.lead_id = p.lead_id and c.follower_id = p.follower_id and ahead = 0)::int as tied_days,
  (select count(*) from turns c where c.lead_id = p.lead_id and c.follower_id = p.follower_id and turned)::int as lead_changes,
  (select max(day) from turns c where c.lead_id = p.lead_id and c.follower_id = p.follower_id and turned) as last_change
from pairs p"""

NEXT_PAIRS = _with(READINGS, DAILY, NEAREST, BASELINES, LATEST, PROGRESS) + """,
free as (
  select subject_id, pct_of_goal,
    row_number() over (order by round(pct_of_goal, 6) desc, subject_id) as n
  from progress where pct_of_goal is not null
    and subject_id not in (select lead_id from subject_pairs union all select follower_id from subject_pairs)
)
select a.subject_id as lead_id, b.subject_id as follower_id, a.pct_of_goal as lead_pct, b.pct_of_goal as follower_pct
from free a join free b on b.n = a.n + 1 where a.n % 2 = 1"""

SYNC_LOOKBACK = _with(DECODED_SUMMARIES, PARSED_GROUPS) + """,
landed as (
  select distinct 'summary' as feed, subject_id, arrival_seq, date, weight from decoded
  where error is null and ok and weight is not null
  union all
  select distinct 'group', subject_id, arrival_seq, date, weight from groups_parsed where weight is not null
),
counting as (
  select feed, subject_id, date, min(arrival_seq) as arrival_seq from landed
  group by feed, subject_id, date, round(weight, 6)
),
lags as (
  select feed, greatest(0, coalesce((select max(l.date) from landed l where l.feed = c.feed
    and l.subject_id = c.subject_id and l.arrival_seq < c.arrival_seq) - c.date, 0)) as lag
  from counting c
),
asked as (select feed, unnest(range(0, max(lag) + 1))::int as lookback_days from lags group by feed)
select a.feed, lookback_days, count(*) filter (where lag > lookback_days) as missed,
  count(*) filter (where lag > lookback_days) / count(*) as missed_share
from asked a join lags l on a.feed = l.feed group by a.feed, lookback_days"""

BY_JOB = {
    "body_composition_change": BODY_COMPOSITION_CHANGE,
    "calibrated_daily_series": CALIBRATED_DAILY_SERIES,
    "duel_history": DUEL_HISTORY,
    "next_pairs": NEXT_PAIRS,
    "sync_lookback": SYNC_LOOKBACK,
    "competition_results": COMPETITION_RESULTS,
    "trend_backtest": TREND_BACKTEST,
    "implausible_entries": IMPLAUSIBLE_ENTRIES,
    "repair_stored_dates": REPAIR_STORED_DATES,
    "unrecovered_failed_days": UNRECOVERED_FAILED_DAYS,
    "scan_readings": SCAN_READINGS,
    "parse_daily_summaries": PARSE_DAILY_SUMMARIES,
    "parse_measure_groups": PARSE_MEASURE_GROUPS,
    "clean_manual_entries": CLEAN_MANUAL_ENTRIES,
    "quarantine_payloads": QUARANTINE_PAYLOADS,
    "drop_missing_weight": DROP_MISSING_WEIGHT,
    "union_feeds": UNION_FEEDS,
    "sync_windows": SYNC_WINDOWS,
    "expand_sync_days": EXPAND_SYNC_DAYS,
    "filter_since_cursor": FILTER_SINCE_CURSOR,
    "dedupe_new_readings": DEDUPE_NEW_READINGS,
    "assign_reading_ids": ASSIGN_READING_IDS,
    "last_write_wins": LAST_WRITE_WINS,
    "advance_cursors": ADVANCE_CURSORS,
    "summary_feed_sync": SUMMARY_FEED_SYNC,
    "summary_backfill": SUMMARY_BACKFILL,
    "group_feed_sync": GROUP_FEED_SYNC,
    "manual_entry_sync": MANUAL_ENTRY_SYNC,
    "daily_mean": DAILY_MEAN,
    "filter_date_range": FILTER_DATE_RANGE,
    "filter_view": FILTER_VIEW,
    "window_extrema": WINDOW_EXTREMA,
    "latest_reading": LATEST_READING,
    "nearest_baseline": NEAREST_BASELINE,
    "resolve_baselines": RESOLVE_BASELINES,
    "goal_trajectory": GOAL_TRAJECTORY_SQL,
    "goal_target": GOAL_TARGET,
    "progress_stats": PROGRESS_STATS,
    "goal_gap_series": GOAL_GAP_SERIES,
    "trend_input": TREND_INPUT,
    "linear_fit": LINEAR_FIT,
    "linear_projection": LINEAR_PROJECTION,
    "lowess_smooth": LOWESS_SMOOTH,
    "lowess_projection": LOWESS_PROJECTION_SQL,
    "projected_outcome": PROJECTED_OUTCOME,
    "goal_crossing_forecast": GOAL_CROSSING_FORECAST,
    "series_table": SERIES_TABLE,
    "aligned_ranges": ALIGNED_RANGES,
    "subject_coverage": SUBJECT_COVERAGE,
    "challenge_standings": CHALLENGE_STANDINGS,
    "pair_head_to_head": PAIR_HEAD_TO_HEAD,
    "cursor_lag_report": CURSOR_LAG_REPORT,
    "feed_freshness": FEED_FRESHNESS,
    "daily_reading_spread": DAILY_READING_SPREAD,
    "source_overlap_days": SOURCE_OVERLAP_DAYS,
    "daily_active_subjects": DAILY_ACTIVE_SUBJECTS,
    "feed_health": FEED_HEALTH,
    "weekly_progress": WEEKLY_PROGRESS,
}
