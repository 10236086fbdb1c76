"""Jobs: each reads the trip tables of a folder and returns one result DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with documented
defaults.  Modules also hold, as constants, an independent SQL statement of
what each job computes, used by the test suite to cross-check results.
"""
