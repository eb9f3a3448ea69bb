"""The warehouse jobs: staging and rd-layer loads, form 101 export and import,
raw-file loads, reports and checks."""
