"""Jobs: warehouse writes, audit, the nightly and monthly runs, named entry points."""
