"""Marketing: channel ROI, budget proposals and the checkout A/B test."""
