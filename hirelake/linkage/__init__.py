"""Record linkage: find records that refer to the same person. Matches are proposed for review, never merged."""
