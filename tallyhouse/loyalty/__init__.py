"""Restaurant loyalty analysis: visits, spend, favourite items and member points."""
