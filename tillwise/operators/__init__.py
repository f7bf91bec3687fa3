"""DataFrame-to-DataFrame operators of the month-end chain and its reports."""
