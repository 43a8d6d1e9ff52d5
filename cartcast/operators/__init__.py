"""DataFrame-to-DataFrame transformations that neither read input paths nor publish outputs.

Results are lazy, but some operators eagerly run a job to build the query plan, for example to
collect the log's dates, measure a table's size or detect skewed keys.
"""
