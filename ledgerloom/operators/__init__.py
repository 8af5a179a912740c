"""Reusable table operators: keys, runs, statistics, SCD, checks and sinks."""

from ledgerloom.operators.checks import (EmptyInputError, domain_violations, duplicate_keys,
                                         orphans, require_rows, rule_violation_counts)
from ledgerloom.operators.keys import (fill_missing_ids, keys_after_max, previous_max,
                                       sequential_keys)
from ledgerloom.operators.ranking import top_k_with_rank
from ledgerloom.operators.runs import consecutive_runs
from ledgerloom.operators.sinks import (done_steps, latest_version, mark_done, publish,
                                        read_latest)
from ledgerloom.operators.stats import histogram_stats, value_histogram
from ledgerloom.operators.text import ordered_join_with_overflow

__all__ = ["EmptyInputError",
           "consecutive_runs", "domain_violations", "done_steps", "duplicate_keys",
           "fill_missing_ids", "histogram_stats", "keys_after_max",
           "latest_version", "mark_done", "ordered_join_with_overflow", "orphans",
           "previous_max", "publish", "read_latest", "require_rows", "rule_violation_counts",
            "sequential_keys", "top_k_with_rank", "value_histogram"]
