"""coinpulse: Spark jobs for polled digital-asset market data.

Raw JSON snapshots of coin markets and of trending coins, NFTs and categories
are typed into staging tables, cleaned and enriched, and published as a
top-movers leaderboard and daily trending metrics.  Tables load incrementally
from per-table high-water marks, can be fully refreshed, and carry data-quality
reports.  Everything is expressed with the DataFrame API so Catalyst plans it.
"""

__version__ = "0.1.0"
