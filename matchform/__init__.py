"""matchform: Spark jobs for competitive-game match histories.

Raw participant rows (bronze) are cleaned into typed ranked matches (silver),
which feed per-player and per-champion reports (gold).  Every job is a
DataFrame plan over whole tables keyed by ``puuid``, so one run serves every
player at once and scales with the cluster.
"""

__all__ = ["config", "session"]
