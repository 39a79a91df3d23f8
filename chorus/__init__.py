"""chorus: social-media activity analytics on Spark.

Loads comment, submission, history and tweet records from landed files or
streams, normalises and deduplicates them into stores, and reports on them:
zero-filled topic trends per community or term, weekday-by-hour posting
schedules, and each user's share of activity across communities.

Every operator is a plain function from DataFrames to a DataFrame, built from
built-in Spark SQL expressions so that Catalyst can prune, push down and
whole-stage-compile the plan.
"""

__version__ = "0.1.0"

from chorus.operators.buckets import period_buckets, time_spine
from chorus.operators.profiles import (activity_span, by_author, community_counts, community_share,
                                       longest_posting_gap, newest_ids, recent_history, share_listing,
                                       user_activity_trend)
from chorus.operators.schedules import (exclude_history, merged_schedule, merged_schedule_matrix,
                                        merged_schedule_sources, posting_schedule, registered_comments,
                                        schedule_matrix)
from chorus.operators.trends import community_trend, stack_series, term_matches, term_trend, trend_axes, trend_matrix

__all__ = [
    "activity_span", "by_author", "community_counts", "community_share", "community_trend", "exclude_history",
    "longest_posting_gap", "merged_schedule", "merged_schedule_matrix", "merged_schedule_sources", "newest_ids",
    "period_buckets", "posting_schedule", "recent_history", "registered_comments", "schedule_matrix",
    "share_listing", "stack_series", "term_matches", "term_trend", "time_spine", "trend_axes", "trend_matrix",
    "user_activity_trend",
]
