with scored as (
  select distinct * from scored_predictions where score is not null and not isnan(score)
), patients as (
  select record_id, age, lower(trim(gender)) as gender from registry_export
  where redcap_event_name = 'index_surgery_arm_1'
  qualify row_number() over (partition by record_id order by exported_at desc) = 1
), named as (
  select s.*, case when p.age is null or isnan(p.age) or p.age < 0 then 'unknown' when p.age < 71 then '[0,71)'
    when p.age < 79 then '[71,79)' when p.age < 88 then '[79,88)' else '[88,inf)' end as band,
    case when p.gender in ('f', 'female') then 'female' when p.gender in ('m', 'male') then 'male' else 'unknown' end as sex
  from scored s left join patients p using (record_id)
), long as (
  select target, model, 'age' as dimension, band as "group", label, score from named
  union all select target, model, 'gender', sex, label, score from named
), counts as (
  select target, model, dimension, "group", score, count(*) as n, count(*) filter (label = 1) as p from long group by all
), below as (
  select *, coalesce(sum(n - p) over (partition by target, model, dimension, "group" order by score
    rows between unbounded preceding and 1 preceding), 0) as lower_negatives from counts
)
select target, model, dimension, "group", sum(n)::bigint as patients, sum(p)::bigint as positives, sum(score * n) / sum(n) as mean_score,
  case when sum(p) > 0 and sum(n - p) > 0 then sum(p * (lower_negatives + (n - p) / 2.0)) / (sum(p) * sum(n - p)) end as roc_auc
from below group by all
