"""Reference SQL for the timing-log jobs, written for DuckDB over ``job_runs`` and ``wiki_files``."""

_RUNS = "SELECT DISTINCT * FROM job_runs"
_OK = f"SELECT * FROM ({_RUNS}) WHERE exit_code = 0 AND wall_seconds IS NOT NULL"

RUNTIME_SCALING_TABLE = (
    "SELECT job, engine, shard_index, (shard_index + 1)::INTEGER AS shards, count(*)::BIGINT AS runs, "
    "min(wall_seconds) AS min_seconds, avg(wall_seconds) AS mean_seconds, max(wall_seconds) AS max_seconds "
    f"FROM ({_OK}) GROUP BY job, engine, shard_index"
)
PAIR_WORD_RUNTIME_RATIO = (
    "SELECT engine, shard_index, pairs_mean, words_mean, pairs_mean / words_mean AS ratio FROM ("
    "SELECT engine, shard_index, avg(wall_seconds) FILTER (WHERE job = 'pairs_near_1000') AS pairs_mean, "
    "avg(wall_seconds) FILTER (WHERE job = 'words_near_1000') AS words_mean "
    f"FROM ({_OK}) WHERE job IN ('pairs_near_1000', 'words_near_1000') GROUP BY engine, shard_index)"
)
RUNTIME_OUTLIERS = (
    "WITH m AS (SELECT campaign_id, shard_index, avg(wall_seconds) AS v "
    f"FROM ({_OK}) GROUP BY campaign_id, shard_index) "
    "SELECT r.run_id, r.campaign_id, r.job, r.engine, r.shard_index, r.wall_seconds, (a.v + b.v) / 2 AS neighbour_mean "
    f"FROM ({_OK}) r JOIN m a ON a.campaign_id = r.campaign_id AND a.shard_index = r.shard_index - 1 "
    "JOIN m b ON b.campaign_id = r.campaign_id AND b.shard_index = r.shard_index + 1 "
    "WHERE r.wall_seconds > 1.5 * (a.v + b.v) / 2"
)
PENDING_BENCHMARK_POINTS = (
    "SELECT campaign_id, job, engine, next_shard_index FROM ("
    "SELECT campaign_id, min(job) AS job, min(engine) AS engine, "
    "coalesce(max(shard_index) FILTER (WHERE exit_code = 0 AND wall_seconds IS NOT NULL) + 1, 0)::INTEGER "
    f"AS next_shard_index FROM ({_RUNS}) GROUP BY campaign_id) WHERE next_shard_index <= 10"
)
RUN_THROUGHPUT = (
    "WITH sizes AS (SELECT shard, sum(strlen(text))::BIGINT AS bytes FROM "
    "(SELECT DISTINCT file_id, shard, text FROM wiki_files) GROUP BY shard), "
    f"reads AS (SELECT DISTINCT run_id, unnest(string_split(folders, '-')) AS shard FROM ({_OK})), "
    "per_run AS (SELECT r.run_id, coalesce(sum(s.bytes), 0)::BIGINT AS input_bytes FROM reads r "
    "LEFT JOIN sizes s ON s.shard = r.shard GROUP BY r.run_id) "
    "SELECT o.run_id, o.job, o.engine, o.shard_index, coalesce(p.input_bytes, 0)::BIGINT AS input_bytes, o.wall_seconds, "
    "CASE WHEN o.wall_seconds = 0 THEN NULL ELSE coalesce(p.input_bytes, 0) / 1000000.0 / o.wall_seconds END AS mb_per_second "
    f"FROM ({_OK}) o LEFT JOIN per_run p ON p.run_id = o.run_id"
)
STREAMING_RUN_LOG = (
    "SELECT run_id, campaign_id, job, engine, shard_index, started_at, wall_seconds, exit_code, "
    "CASE WHEN exit_code = 0 AND wall_seconds IS NOT NULL THEN 'ok' ELSE 'crashed' END AS status "
    f"FROM ({_RUNS})"
)

_SPANS = (
    "SELECT *, epoch_us(started_at) AS s, epoch_us(started_at) + round(wall_seconds * 1000000)::BIGINT AS e "
    f"FROM ({_OK}) WHERE isfinite(wall_seconds) AND wall_seconds > 0"
)
CONCURRENT_RUNS = (
    f"WITH r AS ({_SPANS}) SELECT a.run_id AS run_a, b.run_id AS run_b, (least(a.e, b.e) - greatest(a.s, b.s)) / 1000000 AS overlap_seconds "
    "FROM r a JOIN r b ON a.run_id < b.run_id AND a.s < b.e AND b.s < a.e AND least(a.e, b.e) > greatest(a.s, b.s)"
)
_READS = "SELECT DISTINCT run_id, started_at, unnest(string_split(folders, '-')) AS shard FROM ({runs})"
_LANDED = "SELECT DISTINCT file_id, shard, landed_at, strlen(text) AS bytes FROM wiki_files"
CORPUS_AT_RUN_START = (
    f"SELECT r.run_id, r.shard, count(f.file_id)::BIGINT AS files, coalesce(sum(f.bytes), 0)::BIGINT AS bytes, "
    "arg_max(f.file_id, (f.landed_at, f.file_id)) AS last_file_id, max(f.landed_at) AS last_landed_at "
    f"FROM ({_READS.format(runs=_RUNS)}) r LEFT JOIN ({_LANDED}) f ON f.shard = r.shard AND f.landed_at <= r.started_at GROUP BY r.run_id, r.shard"
)
EXPLAIN_RUN_TIMES = (
    f"WITH r AS ({_SPANS}), c AS ({CONCURRENT_RUNS}), "
    "b AS (SELECT run_id, count(*) AS n, sum(overlap_seconds) AS t FROM (SELECT run_a AS run_id, overlap_seconds FROM c UNION ALL SELECT run_b, overlap_seconds FROM c) GROUP BY run_id), "
    f"m AS (SELECT x.run_id, count(*) AS n FROM ({_READS.format(runs='r')}) x JOIN ({_LANDED}) f ON f.shard = x.shard AND f.landed_at > x.started_at GROUP BY x.run_id), "
    "e AS (SELECT job, engine, shard_index, median(wall_seconds) AS v FROM r GROUP BY ALL) "
    "SELECT r.run_id, r.job, r.engine, r.shard_index, r.wall_seconds, e.v AS expected_seconds, r.wall_seconds / e.v AS slowdown, "
    "coalesce(b.n, 0)::BIGINT AS other_runs, coalesce(b.t, 0)::DOUBLE AS busy_seconds, coalesce(m.n, 0)::BIGINT AS missing_files "
    "FROM r JOIN e USING (job, engine, shard_index) LEFT JOIN b USING (run_id) LEFT JOIN m USING (run_id)"
)
STALLED_CAMPAIGNS = (
    "WITH c AS (SELECT campaign_id, min(started_at) AS complete FROM job_runs "
    "WHERE exit_code = 0 AND wall_seconds IS NOT NULL AND NOT isnan(wall_seconds) AND shard_index = 10 GROUP BY campaign_id), "
    "s AS (SELECT campaign_id, started_at, arg_max({'run_id': run_id, 'job': job, 'engine': engine, 'shard_index': shard_index}, run_id) AS run "
    "FROM job_runs GROUP BY campaign_id, started_at), "
    "n AS (SELECT *, lead(started_at) OVER (PARTITION BY campaign_id ORDER BY started_at) AS next FROM s) "
    "SELECT n.campaign_id, started_at AS stalled_after, run.run_id, run.job, run.engine, run.shard_index FROM n LEFT JOIN c USING (campaign_id) "
    "WHERE (next IS NULL OR next > started_at + INTERVAL 30 MINUTE) AND (complete IS NULL OR complete > started_at)"
)

QUERIES = {
    "runtime_scaling_table": RUNTIME_SCALING_TABLE,
    "pair_word_runtime_ratio": PAIR_WORD_RUNTIME_RATIO,
    "runtime_outliers": RUNTIME_OUTLIERS,
    "pending_benchmark_points": PENDING_BENCHMARK_POINTS,
    "run_throughput": RUN_THROUGHPUT,
    "concurrent_runs": CONCURRENT_RUNS,
    "corpus_at_run_start": CORPUS_AT_RUN_START,
    "explain_run_times": EXPLAIN_RUN_TIMES,
    "stalled_campaigns": STALLED_CAMPAIGNS,
}
