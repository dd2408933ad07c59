"""SQL fragments (DuckDB dialect) shared by the reference queries.

Each report module states what it computes a second time, as plain SQL
over the same tables, so tests can compare the Spark plan with an
independent engine. These fragments keep the common definitions
(rating*, exported strings, sessions) identical across those queries.
"""

# Python's white space (str.strip / re \s): Unicode separators, \t-\r,
# U+001C-U+001F and U+0085.
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def exported(col: str) -> str:
    """NULL or 'nan' (after stripping) become ''; otherwise the stripped text."""
    return (f"(CASE WHEN {col} IS NULL OR {strip(col)} = 'nan' THEN '' "
            f"ELSE {strip(col)} END)")


def full_lower(col: str) -> str:
    """Lower case by full Unicode rules: dotted capital I keeps its dot as
    U+0307, and a capital sigma ending a word becomes final sigma."""
    return (f"lower(regexp_replace(replace({col}, 'İ', 'i' || chr(775)), "
            f"'(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'))")


def clean_text(col: str = "prompt_text") -> str:
    return f"trim(regexp_replace({full_lower(f'coalesce({col}, {chr(39)}{chr(39)})')}, '{WS}+', ' ', 'g'))"


def nn(col: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def mean_round(total: str, count: str, digits: int = 3) -> str:
    s = 10 ** digits
    return (f"(CASE WHEN ({count}) > 0 THEN round_even(CAST({total} AS DOUBLE) * {s}.0 "
            f"/ ({count}), 0) / {s}.0 END)")


RATING_MEDIAN = ("(SELECT median(feedback_rating) FROM prompt_logs "
                 "WHERE NOT isnan(feedback_rating))")

# prompt_logs with rating* as ``rating`` and the success flag.
RATED = f"""rated AS (
    SELECT *, coalesce({nn('feedback_rating')}, {RATING_MEDIAN}) AS rating,
           CASE WHEN completion_status = 'Success' THEN 1 ELSE 0 END AS ok
    FROM prompt_logs)"""

WORDS = (f"(CASE WHEN {clean_text()} = '' THEN 0 ELSE "
         f"length({clean_text()}) - length(replace({clean_text()}, ' ', '')) + 1 END)")

# engagement of a rated row, to 2 decimals, half even
ENGAGEMENT = ("round_even((rating * 0.4 + ok * 2 * 0.3 + "
              f"least(greatest({WORDS} / 20.0, 0.0), 2.0) * 0.3) * 100, 0) / 100")

# rated rows plus engagement, word count and clean text
FEATURED = f"""{RATED},
featured AS (
    SELECT *, {ENGAGEMENT} AS engagement, {WORDS} AS words, {clean_text()} AS clean
    FROM rated)"""

GAP_US = 1_800_000_000

# Sessions of non-null users over ``rated``: rows ordered by (timestamp
# NULLS LAST, prompt_id NULLS LAST); a new session at a user's first row, at
# a NULL timestamp on either side, or after a gap over 30 minutes.
SESSIONS = f"""gapped AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) AS gap_us
    FROM rated WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp ASC NULLS LAST, prompt_id ASC NULLS LAST)),
sess AS (
    SELECT *, sum(CASE WHEN gap_us IS NULL OR gap_us > {GAP_US} THEN 1 ELSE 0 END) OVER (
        PARTITION BY user_id ORDER BY timestamp ASC NULLS LAST, prompt_id ASC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM gapped),
sessions AS (
    SELECT user_id, session_number,
           user_id || '_session_' || CAST(session_number AS VARCHAR) AS session_id,
           count(prompt_id) AS prompts_in_session, count(*) AS rows_in_session,
           min(timestamp) AS session_start, max(timestamp) AS session_end,
           coalesce(epoch_us(max(timestamp)) - epoch_us(min(timestamp)), 0) AS duration_us,
           coalesce((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 60000000.0, 0.0)
               AS session_duration_minutes,
           avg(rating) AS avg_session_rating, avg(ok) AS session_success_rate,
           CASE WHEN count(prompt_id) = 1 THEN 'Single Query'
                WHEN count(prompt_id) <= 3 THEN 'Short Session'
                WHEN count(prompt_id) <= 6 THEN 'Medium Session'
                ELSE 'Long Session' END AS session_type
    FROM sess GROUP BY user_id, session_number)"""

SESSIONIZED = f"""{RATED},
{SESSIONS}"""

ORDER_KEY = "timestamp ASC NULLS LAST, prompt_id ASC NULLS LAST, received_at ASC NULLS LAST"


def first_of(col: str, desc: bool = False) -> str:
    """The value of ``col`` on the first (or last) row where it is not NULL."""
    order = ORDER_KEY if not desc else (
        "timestamp DESC NULLS FIRST, prompt_id DESC NULLS FIRST, received_at DESC NULLS FIRST")
    return f"first({col} ORDER BY {order}) FILTER (WHERE {col} IS NOT NULL)"


def version_sums(label: str, prefix: str, latency: bool = False) -> str:
    """Partial sums of one prompt version over ``featured``/``rated`` rows."""
    f = f"FILTER (WHERE prompt_version = '{label}')"
    cols = [f"count(*) {f} AS {prefix}_events",
            f"sum(rating) {f} AS {prefix}_r_sum", f"count(rating) {f} AS {prefix}_r_n",
            f"sum(ok) {f} AS {prefix}_s_sum"]
    if latency:
        cols += [f"sum({nn('response_time')}) {f} AS {prefix}_t_sum",
                 f"count({nn('response_time')}) {f} AS {prefix}_t_n",
                 f"sum(CAST(round_even(engagement * 100, 0) AS BIGINT)) {f} AS {prefix}_e_sum",
                 f"count(engagement) {f} AS {prefix}_e_n"]
    return ", ".join(cols)


def version_means(latency: bool = False) -> str:
    cols = []
    for p in ("v1", "v2"):
        cols += [f"{mean_round(p + '_r_sum', p + '_r_n')} AS {p}_avg_rating",
                 f"{mean_round(p + '_s_sum', p + '_events')} AS {p}_success_rate"]
        if latency:
            cols += [f"{mean_round(p + '_t_sum', p + '_t_n')} AS {p}_avg_response_time",
                     f"(CASE WHEN {p}_e_n > 0 THEN round_even({p}_e_sum * 10.0 / {p}_e_n, 0)"
                     f" / 1000.0 END) AS {p}_avg_engagement"]
    return ", ".join(cols)


def lifts(new_r="v2_avg_rating", base_r="v1_avg_rating", new_s="v2_success_rate",
          base_s="v1_success_rate", win="V2 Wins", lose="V1 Wins") -> str:
    return (f"CASE WHEN {base_r} <> 0 THEN ({new_r} - {base_r}) / {base_r} * 100.0 END"
            f" AS rating_improvement_pct, "
            f"CASE WHEN {base_s} <> 0 THEN ({new_s} - {base_s}) / {base_s} * 100.0 END"
            f" AS success_improvement_pct, "
            f"CASE WHEN {new_r} - {base_r} > 0 AND {new_s} - {base_s} > 0 THEN '{win}' "
            f"WHEN {new_r} - {base_r} < 0 AND {new_s} - {base_s} < 0 THEN '{lose}' "
            f"ELSE 'Mixed Results' END")


def kpis(extra: str = "") -> str:
    """The common KPI columns over ``rated`` rows."""
    return ("count(*) AS events, count(DISTINCT user_id) AS users, avg(ok) AS success_rate, "
            "avg(rating) AS avg_rating, "
            "avg(CASE WHEN rating >= 4 THEN 1 ELSE 0 END) AS high_rating_share" + extra)
