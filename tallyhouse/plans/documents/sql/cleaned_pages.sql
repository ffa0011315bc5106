SELECT filename, page_no, error,
       regexp_replace(
           replace(replace(replace(page_text, ' ', ''), '注:本副本由云岫市规划档案馆出具，仅限窗口核验', ''), '云岫市规划档案馆', ''),
           '\n1、([^\n]+\n)*', '', 'g') AS page_text
FROM {{file_pages}}
