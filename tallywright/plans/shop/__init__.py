"""E-commerce analytics: order cleaning, revenue, customer segments and purchase cohorts."""
