"""Reusable DataFrame operators.

aggregate   grouped means, distinct counts, spreads, end-point means, eager
            aggregation below many-to-many joins, latest row per key, percentiles
rank        distributed global rank, rank sums, top-k and both-ends selection
pairs       many-to-many pairings, cohort gaps, row repetition, checked broadcast
reshape     pivots with fixed values, unpivot, stacked segments, two-level totals
quality     missing-value profile, IQR fences and flags, medians, grain checks, slopes
validate    raw extract rules and cells
revisions   revision counts and out-of-order arrivals per cell
"""
