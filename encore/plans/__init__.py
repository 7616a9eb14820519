"""Jobs over a landed root.

Every job takes ``(spark, root)`` (the folder holding the landed tables) plus
optional parameters and returns a DataFrame.  Jobs that save something write
under a fresh folder of the session's working root (``spark.checkpoint.dir``)
unless given an output path.  Jobs about "the day" default to the latest
landed day of their input; jobs whose rows carry ``date_save`` default to
every landed day in one plan.
"""
