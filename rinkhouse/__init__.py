"""rinkhouse: typed hockey tables from landed API documents, built on Spark.

Loads flatten nested JSON feeds (club schedules, rosters, play-by-play, shift
charts, boxscores, player tracking and betting odds) into keyed tables with
DataFrame operations, then analyse them.
"""
