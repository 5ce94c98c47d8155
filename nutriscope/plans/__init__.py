"""The analyses, preparation, profiling and report jobs, as functions of DataFrames.

obesity       analyses of the obesity table
malnutrition  analyses of the malnutrition table
combined      analyses comparing both tables
prepare       raw extract preparation, quarantine and merges into stored tables
profile       missing values, unusual values, repairs, distributions, revisions
report        runs named analyses or groups of them and writes each result
"""
