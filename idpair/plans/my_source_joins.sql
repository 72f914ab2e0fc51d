LEFT JOIN telco USING (old_ifa)
LEFT JOIN bands USING (old_ifa)
LEFT JOIN lists USING (old_ifa)
LEFT JOIN homes USING (old_ifa)
