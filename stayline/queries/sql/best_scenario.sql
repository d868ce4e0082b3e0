-- needs: campaign_scenarios
SELECT CASE WHEN count(*) = 1 THEN min(scenario) END AS best_scenario_label,
       max(expected_net_value) AS best_scenario_net_value
FROM campaign_scenarios
WHERE expected_net_value = (SELECT max(expected_net_value) FROM campaign_scenarios)
