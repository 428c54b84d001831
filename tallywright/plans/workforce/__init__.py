"""Workforce analytics: attrition drivers and employee attrition risk prediction."""
