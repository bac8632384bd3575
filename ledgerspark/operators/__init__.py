"""Pure DataFrame transformations: feeds, marts, reports and checks."""
